-- The five raw rows with the latest pickup (ties broken on the other columns).
SELECT * FROM yellow_trips
ORDER BY tpep_pickup_datetime DESC NULLS LAST, VendorID DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, RatecodeID DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, congestion_surcharge DESC NULLS LAST, Airport_fee DESC NULLS LAST, cbd_congestion_fee DESC NULLS LAST, total_amount DESC NULLS LAST, file_month DESC NULLS LAST
LIMIT 5
