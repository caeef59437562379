-- uses: concept_id_lookup
SELECT request_id, concept, concept_id FROM heat_requests LEFT JOIN concept_id_lookup USING (concept)
