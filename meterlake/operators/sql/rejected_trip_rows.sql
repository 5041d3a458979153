-- Raw rows the outlier rules drop, with the first rule broken.
SELECT trip_id, meter_on, meter_off, trip_distance,
    CASE
        WHEN NOT coalesce(meter_on < meter_off, false) THEN 'bad_times'
        WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 500, false) THEN 'bad_distance'
        ELSE 'too_fast'
    END AS reason
FROM reconciled
WHERE NOT coalesce(
    meter_on < meter_off AND trip_distance > 0 AND trip_distance < 500
    AND datediff('second', meter_on, meter_off) > 0
    AND CAST(trip_distance * 100 AS BIGINT) * 36 < 100 * datediff('second', meter_on, meter_off), false)
