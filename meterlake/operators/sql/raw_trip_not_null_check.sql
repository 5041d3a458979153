-- Raw columns holding nulls where they must not.
SELECT column_name, failures FROM (
    UNPIVOT (
        SELECT
        count(*) FILTER (WHERE VendorID IS NULL) AS "VendorID",
        count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS "tpep_pickup_datetime",
        count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS "tpep_dropoff_datetime",
        count(*) FILTER (WHERE passenger_count IS NULL AND payment_type IS NOT NULL AND payment_type <> 0) AS "passenger_count",
        count(*) FILTER (WHERE trip_distance IS NULL) AS "trip_distance",
        count(*) FILTER (WHERE RatecodeID IS NULL AND payment_type IS NOT NULL AND payment_type <> 0) AS "RatecodeID",
        count(*) FILTER (WHERE store_and_fwd_flag IS NULL AND payment_type IS NOT NULL AND payment_type <> 0) AS "store_and_fwd_flag",
        count(*) FILTER (WHERE PULocationID IS NULL) AS "PULocationID",
        count(*) FILTER (WHERE DOLocationID IS NULL) AS "DOLocationID",
        count(*) FILTER (WHERE payment_type IS NULL) AS "payment_type",
        count(*) FILTER (WHERE fare_amount IS NULL) AS "fare_amount",
        count(*) FILTER (WHERE extra IS NULL) AS "extra",
        count(*) FILTER (WHERE mta_tax IS NULL) AS "mta_tax",
        count(*) FILTER (WHERE tip_amount IS NULL) AS "tip_amount",
        count(*) FILTER (WHERE tolls_amount IS NULL) AS "tolls_amount",
        count(*) FILTER (WHERE improvement_surcharge IS NULL) AS "improvement_surcharge",
        count(*) FILTER (WHERE congestion_surcharge IS NULL AND payment_type IS NOT NULL AND payment_type <> 0) AS "congestion_surcharge",
        count(*) FILTER (WHERE Airport_fee IS NULL AND payment_type IS NOT NULL AND payment_type <> 0) AS "Airport_fee",
        count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS "cbd_congestion_fee",
        count(*) FILTER (WHERE total_amount IS NULL) AS "total_amount"
        FROM yellow_trips
    ) ON COLUMNS(*) INTO NAME column_name VALUE failures
) WHERE failures > 0
