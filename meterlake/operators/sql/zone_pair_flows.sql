-- Monthly origin-destination matrix.
SELECT
    CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month,
    meter_on_zone_id,
    meter_off_zone_id,
    count(*) AS total_trips,
    CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
    CAST(sum(datediff('second', meter_on, meter_off)) AS DOUBLE) / count(*) AS avg_duration_seconds,
    CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_trip_distance
FROM fact
GROUP BY ALL
