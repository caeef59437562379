-- uses: membership_snapshot_backfill
SELECT map_key AS symbol, members AS concepts, n_members AS n_concepts
FROM membership_snapshot_backfill
WHERE map_name = 'stock_concepts' AND record_date = DATE '2023-12-31'
