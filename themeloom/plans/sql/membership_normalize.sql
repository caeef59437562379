-- uses: typed_constituents
SELECT seq, concept, symbol, symbol_name, event_date, similarity, status,
       coalesce(fault, CASE WHEN concept IS NULL THEN 'unknown_concept' END) AS reject_reason
FROM typed_constituents
LEFT JOIN (SELECT concept_id, arg_max(concept, seq) AS concept FROM concept_catalog GROUP BY concept_id)
USING (concept_id)
WHERE seq IS NOT NULL
