-- Cleaned and flagged recent row counts when they differ.
SELECT * FROM (
    SELECT (SELECT count(*) FROM (SELECT * FROM cleaned WHERE CAST(meter_on AS DATE) >= (SELECT max(CAST(meter_on AS DATE)) FROM cleaned) - INTERVAL 35 DAY)) AS cleaned_rows,
           (SELECT count(*) FROM (SELECT * FROM flagged WHERE CAST(meter_on AS DATE) >= (SELECT max(CAST(meter_on AS DATE)) FROM flagged) - INTERVAL 35 DAY)) AS flagged_rows
) WHERE cleaned_rows <> flagged_rows
