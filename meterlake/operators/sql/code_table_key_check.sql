-- Null and repeated keys per code table.
SELECT *, CASE WHEN null_keys + repeated_keys = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    SELECT 'meter_vendors' AS table_name, CAST((SELECT count(*) FROM meter_vendors WHERE id IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM (SELECT id FROM meter_vendors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
    UNION ALL SELECT 'rate_codes' AS table_name, CAST((SELECT count(*) FROM rate_codes WHERE id IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM (SELECT id FROM rate_codes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
    UNION ALL SELECT 'payment_types' AS table_name, CAST((SELECT count(*) FROM payment_types WHERE id IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM (SELECT id FROM payment_types WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
    UNION ALL SELECT 'store_flags' AS table_name, CAST((SELECT count(*) FROM store_flags WHERE flag IS NULL) AS BIGINT) AS null_keys, CAST((SELECT count(*) FROM (SELECT flag FROM store_flags WHERE flag IS NOT NULL GROUP BY flag HAVING count(*) > 1)) AS BIGINT) AS repeated_keys
)
