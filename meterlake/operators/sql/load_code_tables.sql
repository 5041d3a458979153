-- The four code tables as typed (dimension, code, description) rows.
SELECT 'vendor' AS dimension, CAST(CAST(id AS SMALLINT) AS VARCHAR) AS code, description FROM meter_vendors
UNION ALL SELECT 'rate_code', CAST(CAST(id AS SMALLINT) AS VARCHAR), description FROM rate_codes
UNION ALL SELECT 'payment_type', CAST(CAST(id AS SMALLINT) AS VARCHAR), description FROM payment_types
UNION ALL SELECT 'store_flag', flag, description FROM store_flags
