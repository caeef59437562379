-- uses: concept_return_index
SELECT range_id, concept, trade_date AS index_date, weighted_return
FROM date_ranges JOIN concept_return_index USING (concept)
WHERE start_date IS NULL OR trade_date >= start_date
