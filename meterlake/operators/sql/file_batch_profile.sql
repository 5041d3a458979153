-- Per landed file: rows, repeats, rows outside the month, pickup range.
SELECT
    file_month,
    count(*) AS rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, Airport_fee, cbd_congestion_fee, total_amount, file_month FROM yellow_trips d WHERE d.file_month IS NOT DISTINCT FROM y.file_month)) AS repeated_rows,
    count(*) FILTER (WHERE tpep_pickup_datetime < CAST(file_month AS TIMESTAMP)) AS before_month,
    count(*) FILTER (WHERE tpep_pickup_datetime >= CAST(file_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS after_month,
    min(tpep_pickup_datetime) AS min_pickup,
    max(tpep_pickup_datetime) AS max_pickup
FROM yellow_trips y
GROUP BY file_month
