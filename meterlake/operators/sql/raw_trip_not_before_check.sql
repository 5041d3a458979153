-- Raw trips timed before 1970-01-01.
SELECT column_name, failures FROM (
    SELECT 'tpep_pickup_datetime' AS column_name, count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '1970-01-01 00:00:00') AS failures FROM yellow_trips
    UNION ALL SELECT 'tpep_dropoff_datetime', count(*) FILTER (WHERE tpep_dropoff_datetime < TIMESTAMP '1970-01-01 00:00:00') FROM yellow_trips
) WHERE failures > 0
