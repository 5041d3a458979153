-- Recent flagged trips with a null flag.
SELECT trip_id, is_suspicious, is_returned FROM (SELECT * FROM flagged WHERE CAST(meter_on AS DATE) >= (SELECT max(CAST(meter_on AS DATE)) FROM flagged) - INTERVAL 35 DAY)
WHERE is_suspicious IS NULL OR is_returned IS NULL
