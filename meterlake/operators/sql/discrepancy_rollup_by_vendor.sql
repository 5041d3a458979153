-- Discrepancy share per vendor over all months.
SELECT
    vendor_id, vendor_name, total_trips, total_trips_with_discrepancy,
    CASE WHEN total_trips_with_discrepancy IS NULL OR total_trips IS NULL OR total_trips = 0 THEN NULL ELSE CAST((CASE WHEN (total_trips_with_discrepancy < 0) <> (total_trips < 0) THEN -1 ELSE 1 END) * ((2 * abs(total_trips_with_discrepancy) * 10000 + abs(total_trips)) // (2 * abs(total_trips))) AS DOUBLE) / 10000.0 END AS trips_with_discrepancy_share,
    min_payment_discrepancy, max_payment_discrepancy
FROM (
    SELECT vendor_id, vendor_name,
        count(*) AS total_trips,
        count(*) FILTER (WHERE NOT coalesce(total_amount = calculated_total_amount, false)) AS total_trips_with_discrepancy,
        min(payment_discrepancy) AS min_payment_discrepancy,
        max(payment_discrepancy) AS max_payment_discrepancy
    FROM fact
    GROUP BY ALL
)
