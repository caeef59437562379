-- The events of the feed's latest answers, numbered by catalog entry and then by record.
-- uses: typed_constituents, catalog_ingest
SELECT symbol, symbol_name, event_date, similarity, concept, status,
       TIMESTAMP '2024-01-20 12:00:00' AS updated_at,
       row_number() OVER (ORDER BY c.response_id, c.item_no, r.response_id, r.item_no) AS arrival
FROM typed_constituents r JOIN catalog_ingest c USING (concept_id)
WHERE is_current AND fault IS NULL
