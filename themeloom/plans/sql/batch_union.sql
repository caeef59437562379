-- uses: membership_normalize
SELECT * FROM membership_log
UNION ALL BY NAME
SELECT * EXCLUDE (seq, reject_reason) FROM membership_normalize WHERE reject_reason IS NULL
