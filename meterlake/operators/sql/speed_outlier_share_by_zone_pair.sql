SELECT meter_on_zone_id, meter_off_zone_id, count(*) AS total_trips,
       count(*) FILTER (too_fast) AS too_fast_trips,
       round(CAST(count(*) FILTER (too_fast) AS DECIMAL(18,8)) / count(*), 4) AS too_fast_share
FROM (
    SELECT *, coalesce(meter_on < meter_off AND trip_distance > 0 AND trip_distance < 500, false)
              AND NOT coalesce(trip_distance * 3600 < 100 * datediff('second', meter_on, meter_off), false) AS too_fast
    FROM staged
)
GROUP BY ALL
