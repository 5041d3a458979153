-- Raw code values outside their accepted lists.
SELECT column_name, value, count(*) AS failures FROM (
    SELECT 'VendorID' AS column_name, CAST(VendorID AS VARCHAR) AS value FROM yellow_trips WHERE VendorID NOT IN (1, 2, 6, 7)
    UNION ALL SELECT 'RatecodeID', CAST(RatecodeID AS VARCHAR) FROM yellow_trips WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99)
    UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM yellow_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR) FROM yellow_trips WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)
)
GROUP BY ALL
