-- uses: heat_normalize
SELECT * EXCLUDE (reject_reason) FROM heat_normalize WHERE reject_reason IS NULL
