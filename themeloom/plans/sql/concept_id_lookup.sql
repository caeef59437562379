SELECT concept, concept_id, n_ids, current_name
FROM (SELECT concept, arg_max(concept_id, seq) AS concept_id, count(DISTINCT concept_id) AS n_ids
      FROM concept_catalog GROUP BY concept)
JOIN (SELECT concept_id, arg_max(concept, seq) AS current_name FROM concept_catalog GROUP BY concept_id)
USING (concept_id)
