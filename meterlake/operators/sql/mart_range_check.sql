-- Report hours in 0-23 and weekdays in 1-7; a null counts as outside.
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'hour_in_0_23' AS check_name, CAST((
        SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS m, hour(meter_on) AS h FROM fact GROUP BY 1, 2)
        WHERE NOT coalesce(h BETWEEN 0 AND 23, false)) AS BIGINT) AS failures
    UNION ALL
    SELECT 'day_of_week_in_1_7', CAST((
        SELECT count(*) FROM (SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS m, isodow(meter_on) AS d FROM fact GROUP BY 1, 2)
        WHERE NOT coalesce(d BETWEEN 1 AND 7, false)) AS BIGINT)
)
