-- Monthly tips relative to fares per payment type.
SELECT *, CASE WHEN total_tip_amount IS NULL OR total_fare_amount IS NULL OR total_fare_amount = 0 THEN NULL ELSE CAST((CASE WHEN (total_tip_amount < 0) <> (total_fare_amount < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(total_tip_amount * 100 AS HUGEINT)) * 10000 + abs(CAST(total_fare_amount * 100 AS HUGEINT))) // (2 * abs(CAST(total_fare_amount * 100 AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS tip_to_fare
FROM (
    SELECT CAST(date_trunc('month', CAST(meter_on AS DATE)) AS TIMESTAMP) AS report_year_month, payment_type, payment_type_description,
        count(*) AS total_trips,
        CAST(sum(fare_amount) AS DECIMAL(38,2)) AS total_fare_amount,
        CAST(sum(tip_amount) AS DECIMAL(38,2)) AS total_tip_amount
    FROM fact
    GROUP BY ALL
)
