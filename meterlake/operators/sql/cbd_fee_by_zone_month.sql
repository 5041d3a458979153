-- Monthly central-district fee counts and sums per pickup zone.
SELECT
    CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month,
    meter_on_zone_id,
    count(*) AS total_trips,
    count(*) FILTER (WHERE cbd_congestion_fee > 0) AS charged_trips,
    count(cbd_congestion_fee) AS reported_trips,
    CAST(sum(cbd_congestion_fee) AS DECIMAL(38,2)) AS total_cbd_fee
FROM fact
GROUP BY ALL
