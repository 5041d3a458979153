-- Charge-and-reversal groups of cleaned trips.
SELECT * FROM reversal_groups
