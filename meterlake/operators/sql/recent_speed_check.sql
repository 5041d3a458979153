-- Recent fact trips outside 0-100 mph.
SELECT trip_id, average_speed FROM (SELECT * FROM fact WHERE CAST(meter_on AS DATE) >= (SELECT max(CAST(meter_on AS DATE)) FROM fact) - INTERVAL 35 DAY)
WHERE average_speed IS NOT NULL AND (average_speed < 0 OR average_speed > 100)
