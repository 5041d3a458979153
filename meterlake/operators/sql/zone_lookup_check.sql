-- Seven checks of the zone lookup and its enrichment.
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'locationid_unique' AS check_name, CAST((SELECT count(*) FROM (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL GROUP BY locationid HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'locationid_not_null' AS check_name, CAST((SELECT count(*) FROM taxi_zones WHERE locationid IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'borough_not_null' AS check_name, CAST((SELECT count(*) FROM taxi_zones WHERE borough IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'zone_not_null' AS check_name, CAST((SELECT count(*) FROM taxi_zones WHERE zone IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'service_zone_not_null' AS check_name, CAST((SELECT count(*) FROM taxi_zones WHERE service_zone IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'zone_status_not_null' AS check_name, CAST((SELECT count(*) FROM zones WHERE zone_status IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'zone_status_accepted' AS check_name, CAST((SELECT count(*) FROM zones WHERE zone_status IS NULL OR zone_status NOT IN ('Zone unknown', 'Zone outside service area', 'Zone inside service area')) AS BIGINT) AS failures
)
