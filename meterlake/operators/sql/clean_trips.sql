-- Valid trips, one row per trip key (the longest copy).
SELECT * FROM cleaned
