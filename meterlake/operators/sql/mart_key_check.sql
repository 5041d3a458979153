-- Per report: repeated declared keys and rows with a null key part.
SELECT *, CASE WHEN repeated_keys + null_key_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'daily_totals_by_pickup_zone' AS mart_name,
        CAST((SELECT count(*) FROM (SELECT report_year_month, date, pickup_borough, pickup_zone FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, CAST(meter_on AS DATE) AS date, pickup_borough, pickup_zone FROM fact GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
        CAST((SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, CAST(meter_on AS DATE) AS date, pickup_borough, pickup_zone FROM fact GROUP BY ALL) WHERE report_year_month IS NULL OR date IS NULL OR pickup_borough IS NULL OR pickup_zone IS NULL) AS BIGINT) AS null_key_rows
    UNION ALL
    SELECT 'weekly_totals_by_pickup_zone' AS mart_name,
        CAST((SELECT count(*) FROM (SELECT year_week, pickup_borough, pickup_zone FROM (SELECT CAST(isoyear(meter_on) * 100 + week(meter_on) AS BIGINT) AS year_week, pickup_borough, pickup_zone FROM fact GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
        CAST((SELECT count(*) FROM (SELECT CAST(isoyear(meter_on) * 100 + week(meter_on) AS BIGINT) AS year_week, pickup_borough, pickup_zone FROM fact GROUP BY ALL) WHERE year_week IS NULL OR pickup_borough IS NULL OR pickup_zone IS NULL) AS BIGINT) AS null_key_rows
    UNION ALL
    SELECT 'totals_by_hour' AS mart_name,
        CAST((SELECT count(*) FROM (SELECT report_year_month, hour FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, hour(meter_on) AS hour FROM fact GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
        CAST((SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, hour(meter_on) AS hour FROM fact GROUP BY ALL) WHERE report_year_month IS NULL OR hour IS NULL) AS BIGINT) AS null_key_rows
    UNION ALL
    SELECT 'totals_by_weekday' AS mart_name,
        CAST((SELECT count(*) FROM (SELECT report_year_month, day_of_week FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, isodow(meter_on) AS day_of_week FROM fact GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
        CAST((SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, isodow(meter_on) AS day_of_week FROM fact GROUP BY ALL) WHERE report_year_month IS NULL OR day_of_week IS NULL) AS BIGINT) AS null_key_rows
    UNION ALL
    SELECT 'discrepancy_report' AS mart_name,
        CAST((SELECT count(*) FROM (SELECT report_year_month, vendor_id, rate_code_id, payment_type FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, vendor_id, vendor_name, rate_code_id, rate_code_description, payment_type, payment_type_description FROM fact GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
        CAST((SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, vendor_id, vendor_name, rate_code_id, rate_code_description, payment_type, payment_type_description FROM fact GROUP BY ALL) WHERE report_year_month IS NULL OR vendor_id IS NULL OR rate_code_id IS NULL OR payment_type IS NULL) AS BIGINT) AS null_key_rows
    UNION ALL
    SELECT 'quality_flag_report' AS mart_name,
        CAST((SELECT count(*) FROM (SELECT report_year_month, vendor_id, rate_code_id, payment_type FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, vendor_id, vendor_name, rate_code_id, rate_code_description, payment_type, payment_type_description FROM fact GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
        CAST((SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, vendor_id, vendor_name, rate_code_id, rate_code_description, payment_type, payment_type_description FROM fact GROUP BY ALL) WHERE report_year_month IS NULL OR vendor_id IS NULL OR rate_code_id IS NULL OR payment_type IS NULL) AS BIGINT) AS null_key_rows
)
