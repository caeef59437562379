-- uses: membership_snapshot_backfill
SELECT map_key AS concept, members AS stocks, n_members AS n_stocks
FROM membership_snapshot_backfill
WHERE map_name = 'concept_stocks' AND record_date = DATE '2023-12-31'
