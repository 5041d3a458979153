-- Eleven checks of the fact.
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'trip_id_unique' AS check_name, CAST((SELECT count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'trip_id_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE trip_id IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'pickup_borough_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE pickup_borough IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'pickup_zone_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE pickup_zone IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'pickup_service_zone_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE pickup_service_zone IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'pickup_zone_status_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE pickup_zone_status IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'dropoff_borough_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE dropoff_borough IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'dropoff_zone_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE dropoff_zone IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'dropoff_service_zone_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE dropoff_service_zone IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'dropoff_zone_status_not_null' AS check_name, CAST((SELECT count(*) FROM fact WHERE dropoff_zone_status IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'flex_rate_code_is_99' AS check_name, CAST((SELECT count(*) FROM fact WHERE payment_type = 0 AND NOT coalesce(rate_code_id = 99, false)) AS BIGINT) AS failures
)
