-- Recent cleaned trip keys held by more than one row.
SELECT trip_id, count(*) AS n FROM (SELECT * FROM cleaned WHERE CAST(meter_on AS DATE) >= (SELECT max(CAST(meter_on AS DATE)) FROM cleaned) - INTERVAL 35 DAY)
GROUP BY trip_id HAVING count(*) > 1
