-- uses: classified_responses
SELECT response_id, endpoint, concept_id, batch_id, outcome,
       outcome = 'ok'
       AND batch_id = max(batch_id) OVER (PARTITION BY endpoint, concept_id)
       AND response_id = min(response_id) OVER (PARTITION BY endpoint, concept_id, batch_id, outcome, body)
       AS is_current
FROM classified_responses
