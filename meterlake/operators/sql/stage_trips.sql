-- Raw rows with their content key, renamed and typed.
SELECT * FROM staged
