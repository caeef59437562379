-- Stored observations, which have a seq, and fetched ones, which have a response_id.
-- uses: heat_ingest
WITH observations AS (
    SELECT *,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
            FOR text IN [val1, val2]] AS numbers
    FROM (SELECT * FROM raw_heat UNION ALL BY NAME SELECT * FROM heat_ingest)
)
SELECT seq, response_id, item_no, concept_id,
       try_cast(regexp_extract(obs_date, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS trade_date,
       numbers[1] AS hot_index, numbers[2] AS concept_index,
       CASE WHEN trade_date IS NULL THEN 'bad_date'
            WHEN hot_index IS NULL AND trim(val1, ' ') NOT IN ('', 'NaN') THEN 'bad_val1'
            WHEN concept_index IS NULL AND trim(val2, ' ') NOT IN ('', 'NaN') THEN 'bad_val2'
       END AS reject_reason
FROM observations
