-- Cleaned trips with the suspicious and returned flags.
SELECT * FROM flagged
