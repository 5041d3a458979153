, rides AS (SELECT DISTINCT vendor_id, meter_on, meter_off, meter_on_zone_id, meter_off_zone_id FROM cleaned),
ride_days AS (
    SELECT r.*, unnest(generate_series(date_trunc('day', meter_on), date_trunc('day', meter_off - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
    FROM rides r
),
moments AS (SELECT DISTINCT day, greatest(meter_on, day) AS moment FROM ride_days),
levels AS (
    SELECT m.day, m.moment, count(*) AS level
    FROM moments m JOIN ride_days r ON r.day = m.day AND r.meter_on <= m.moment AND m.moment < r.meter_off
    GROUP BY m.day, m.moment
),
peaks AS (SELECT DISTINCT ON (day) day, level, moment FROM levels ORDER BY day, level DESC, moment)
SELECT CAST(p.day AS DATE) AS date, n.rides, p.level AS peak_rides, CAST(p.moment AS TIMESTAMP) AS peak_time
FROM peaks p JOIN (SELECT day, count(*) AS rides FROM ride_days GROUP BY day) n USING (day)
