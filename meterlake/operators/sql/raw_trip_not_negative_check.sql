-- Raw trips with a negative passenger count or distance.
SELECT column_name, failures FROM (
    SELECT 'passenger_count' AS column_name, count(*) FILTER (WHERE passenger_count < 0) AS failures FROM yellow_trips
    UNION ALL SELECT 'trip_distance', count(*) FILTER (WHERE trip_distance < 0) FROM yellow_trips
) WHERE failures > 0
