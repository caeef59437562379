-- uses: resolved_requests, accepted_heat
SELECT request_id, concept, seq, trade_date, concept_index, hot_index
FROM resolved_requests JOIN accepted_heat USING (concept_id)
WHERE trade_date BETWEEN from_date AND to_date
QUALIFY text != 'real' OR row_number() OVER (PARTITION BY request_id ORDER BY trade_date DESC, seq DESC) = 1
