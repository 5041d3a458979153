-- Codes that no raw trip uses.
SELECT 'meter_vendors' AS table_name, CAST(id AS VARCHAR) AS code FROM meter_vendors
WHERE id IS NOT NULL AND id NOT IN (SELECT VendorID FROM yellow_trips WHERE VendorID IS NOT NULL)
UNION ALL
SELECT 'rate_codes', CAST(id AS VARCHAR) FROM rate_codes
WHERE id IS NOT NULL AND id NOT IN (SELECT RatecodeID FROM yellow_trips WHERE RatecodeID IS NOT NULL)
UNION ALL
SELECT 'store_flags', flag FROM store_flags
WHERE flag IS NOT NULL AND flag NOT IN (SELECT store_and_fwd_flag FROM yellow_trips WHERE store_and_fwd_flag IS NOT NULL)
