-- Raw records per pickup zone and pickup hour, over every landed row.
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS records
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
