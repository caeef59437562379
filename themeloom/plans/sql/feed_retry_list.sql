-- uses: classified_responses, catalog_ingest
SELECT concept_id, endpoint,
       coalesce(arg_max(outcome, response_id) FILTER (in_run), 'not_fetched') AS reason,
       count(*) FILTER (in_run) AS n_attempts,
       max(fetched_at) FILTER (outcome = 'ok') AS last_ok_at
FROM (SELECT DISTINCT concept_id, unnest(['constituents', 'heat', 'news']) AS endpoint FROM catalog_ingest)
LEFT JOIN (SELECT *, batch_id = max(batch_id) OVER () AS in_run FROM classified_responses)
USING (concept_id, endpoint)
GROUP BY concept_id, endpoint
HAVING count(*) FILTER (in_run AND outcome = 'ok') = 0
