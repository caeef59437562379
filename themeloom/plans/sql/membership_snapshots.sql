-- uses: membership_snapshot_backfill
SELECT *, TIMESTAMP '2024-01-20 12:00:00' AS updated_at
FROM membership_snapshot_backfill
WHERE record_date = DATE '2023-11-30'
