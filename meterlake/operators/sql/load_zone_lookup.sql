-- The typed and enriched zone lookup.
SELECT * FROM zones
