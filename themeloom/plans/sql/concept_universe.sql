-- uses: concept_id_lookup
SELECT concept, concept_id, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       min(event_date) AS first_event, max(event_date) AS last_event
FROM membership_log LEFT JOIN concept_id_lookup USING (concept)
GROUP BY concept, concept_id
