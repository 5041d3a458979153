-- The raw table after landing every monthly file.
SELECT * FROM yellow_trips
