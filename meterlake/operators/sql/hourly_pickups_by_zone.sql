-- Trips and revenue per pickup zone, ISO weekday and hour.
SELECT
    meter_on_zone_id,
    CAST(isodow(meter_on) AS BIGINT) AS day_of_week,
    CAST(hour(meter_on) AS BIGINT) AS hour,
    count(*) AS total_trips,
    CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM fact
GROUP BY ALL
