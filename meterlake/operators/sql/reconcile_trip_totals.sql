-- Staged rows with the calculated total and the discrepancy.
SELECT * FROM reconciled
