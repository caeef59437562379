-- uses: classified_responses, typed_constituents
WITH answers AS (
    SELECT response_id, concept_id, batch_id, outcome
    FROM classified_responses
    WHERE endpoint = 'constituents' AND concept_id IS NOT NULL
    QUALIFY outcome != 'ok' OR row_number() OVER (PARTITION BY concept_id, batch_id, outcome, body) = 1
)
SELECT a.concept_id, a.batch_id, count(*) FILTER (outcome != 'ok') AS n_failed, count(fault) AS n_rejected,
       count(item_no) FILTER (fault IS NULL) AS n_events,
       count(*) FILTER (fault IS NULL AND status = 'ADD') AS n_added,
       count(*) FILTER (fault IS NULL AND status = 'REMOVE') AS n_removed
FROM answers a LEFT JOIN typed_constituents USING (response_id)
GROUP BY 1, 2
