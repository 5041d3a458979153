-- Raw codes and zone ids with no lookup row.
SELECT column_name, value, count(*) AS failures FROM (
    SELECT 'VendorID' AS column_name, CAST(VendorID AS VARCHAR) AS value FROM yellow_trips WHERE VendorID IS NOT NULL AND VendorID NOT IN (SELECT id FROM meter_vendors WHERE id IS NOT NULL)
    UNION ALL SELECT 'RatecodeID' AS column_name, CAST(RatecodeID AS VARCHAR) AS value FROM yellow_trips WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (SELECT id FROM rate_codes WHERE id IS NOT NULL)
    UNION ALL SELECT 'store_and_fwd_flag' AS column_name, CAST(store_and_fwd_flag AS VARCHAR) AS value FROM yellow_trips WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN (SELECT flag FROM store_flags WHERE flag IS NOT NULL)
    UNION ALL SELECT 'payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS value FROM yellow_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT id FROM payment_types WHERE id IS NOT NULL)
    UNION ALL SELECT 'PULocationID' AS column_name, CAST(PULocationID AS VARCHAR) AS value FROM yellow_trips WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)
    UNION ALL SELECT 'DOLocationID' AS column_name, CAST(DOLocationID AS VARCHAR) AS value FROM yellow_trips WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)
)
GROUP BY ALL
