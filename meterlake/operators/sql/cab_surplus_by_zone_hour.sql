, rides AS (SELECT DISTINCT vendor_id, meter_on, meter_off, meter_on_zone_id, meter_off_zone_id FROM cleaned),
hours AS (
    SELECT meter_on_zone_id AS zone_id, CAST(date_trunc('hour', meter_on) AS TIMESTAMP) AS hour_start, 1 AS pickups, 0 AS dropoffs FROM rides
    UNION ALL
    SELECT meter_off_zone_id, CAST(date_trunc('hour', meter_off) AS TIMESTAMP), 0, 1 FROM rides
),
totals AS (SELECT zone_id, hour_start, sum(pickups) AS pickups, sum(dropoffs) AS dropoffs FROM hours GROUP BY ALL)
SELECT t.zone_id, t.hour_start, any_value(t.pickups) AS pickups, any_value(t.dropoffs) AS dropoffs,
       sum(e.dropoffs - e.pickups) AS surplus_since_midnight
FROM totals t JOIN totals e
  ON e.zone_id IS NOT DISTINCT FROM t.zone_id AND e.hour_start <= t.hour_start
 AND CAST(e.hour_start AS DATE) = CAST(t.hour_start AS DATE)
GROUP BY t.zone_id, t.hour_start
