-- Monthly trips to and from airport zones.
SELECT
    report_year_month, direction, zone_id,
    count(*) AS total_trips,
    CAST(sum(airport_fee) AS DECIMAL(38,2)) AS total_airport_fee,
    CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare_amount
FROM (
    SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, 'pickup' AS direction, meter_on_zone_id AS zone_id, airport_fee, fare_amount
    FROM fact WHERE pickup_service_zone = 'Airports'
    UNION ALL
    SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP), 'dropoff', meter_off_zone_id, airport_fee, fare_amount
    FROM fact WHERE dropoff_service_zone = 'Airports'
)
GROUP BY ALL
