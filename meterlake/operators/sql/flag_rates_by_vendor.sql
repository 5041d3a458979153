-- Suspicious and returned trip rates per vendor over all months.
SELECT
    vendor_id, vendor_name, total_trips, total_suspicious_trips,
    CASE WHEN total_suspicious_trips IS NULL OR total_trips IS NULL OR total_trips = 0 THEN NULL ELSE CAST((CASE WHEN (total_suspicious_trips < 0) <> (total_trips < 0) THEN -1 ELSE 1 END) * ((2 * abs(total_suspicious_trips) * 10000 + abs(total_trips)) // (2 * abs(total_trips))) AS DOUBLE) / 10000.0 END AS suspicious_trips_share,
    total_returned_trips,
    CASE WHEN total_returned_trips IS NULL OR total_trips IS NULL OR total_trips = 0 THEN NULL ELSE CAST((CASE WHEN (total_returned_trips < 0) <> (total_trips < 0) THEN -1 ELSE 1 END) * ((2 * abs(total_returned_trips) * 10000 + abs(total_trips)) // (2 * abs(total_trips))) AS DOUBLE) / 10000.0 END AS returned_trips_share
FROM (
    SELECT vendor_id, vendor_name,
        count(*) AS total_trips,
        count(*) FILTER (WHERE is_suspicious) AS total_suspicious_trips,
        count(*) FILTER (WHERE is_returned) AS total_returned_trips
    FROM fact
    GROUP BY ALL
)
