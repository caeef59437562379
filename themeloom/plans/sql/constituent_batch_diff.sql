-- uses: response_triage, fetched_constituents
WITH batches AS (
    SELECT concept_id, list(DISTINCT batch_id ORDER BY batch_id DESC) AS ids
    FROM response_triage
    WHERE endpoint = 'constituents' AND outcome = 'ok'
    GROUP BY concept_id
    HAVING len(ids) >= 2
), states AS (
    SELECT concept_id, code,
           coalesce(list(DISTINCT state ORDER BY state) FILTER (batch_id = ids[2]), []) AS older,
           coalesce(list(DISTINCT state ORDER BY state) FILTER (batch_id = ids[1]), []) AS newer
    FROM (SELECT *, json_array(isvalid, add_date, del_date, concept_similarity)::TEXT AS state
          FROM fetched_constituents)
    JOIN batches USING (concept_id)
    WHERE code != ''
    GROUP BY concept_id, code
)
SELECT concept_id, code,
       CASE WHEN older = [] THEN 'appeared' WHEN newer = [] THEN 'vanished' ELSE 'changed' END AS change_kind,
       len(older) AS n_old, len(newer) AS n_new
FROM states
WHERE older != newer
