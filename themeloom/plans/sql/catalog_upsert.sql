-- uses: catalog_ingest
SELECT concept_id, coalesce(feed_name, previous_name) AS concept, previous_name,
       CASE WHEN previous_name IS NULL THEN 'new' WHEN feed_name IS NULL THEN 'missing'
            WHEN feed_name = previous_name THEN 'unchanged' ELSE 'renamed' END AS change_kind
FROM (SELECT concept_id, arg_max(concept, seq) AS previous_name FROM concept_catalog GROUP BY concept_id)
FULL JOIN (SELECT concept_id, last(concept ORDER BY response_id, item_no) AS feed_name
           FROM catalog_ingest GROUP BY concept_id)
USING (concept_id)
