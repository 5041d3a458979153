-- Trips whose code or zone got no label, per label column and code.
SELECT label_column, code, count(*) AS trips
FROM (
    SELECT 'vendor_name' AS label_column, CAST(vendor_id AS VARCHAR) AS code FROM fact WHERE vendor_name IN ('No match', 'No zone match')
    UNION ALL
    SELECT 'rate_code_description' AS label_column, CAST(rate_code_id AS VARCHAR) AS code FROM fact WHERE rate_code_description IN ('No match', 'No zone match')
    UNION ALL
    SELECT 'payment_type_description' AS label_column, CAST(payment_type AS VARCHAR) AS code FROM fact WHERE payment_type_description IN ('No match', 'No zone match')
    UNION ALL
    SELECT 'stored_flag_description' AS label_column, CAST(stored_flag AS VARCHAR) AS code FROM fact WHERE stored_flag_description IN ('No match', 'No zone match')
    UNION ALL
    SELECT 'pickup_zone' AS label_column, CAST(meter_on_zone_id AS VARCHAR) AS code FROM fact WHERE pickup_zone IN ('No match', 'No zone match')
    UNION ALL
    SELECT 'dropoff_zone' AS label_column, CAST(meter_off_zone_id AS VARCHAR) AS code FROM fact WHERE dropoff_zone IN ('No match', 'No zone match')
)
GROUP BY ALL
