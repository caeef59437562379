-- Delivered records, which have a seq, and fetched ones, which have a response_id.
-- uses: fetched_constituents
WITH records AS (
    SELECT *, coalesce(add_date, del_date) AS date_text, try_cast(concept_similarity AS DOUBLE) AS number
    FROM (SELECT * FROM raw_constituents UNION ALL BY NAME SELECT * FROM fetched_constituents)
)
SELECT *, code AS symbol, stock_name AS symbol_name,
       try_cast(regexp_extract(date_text, '^(\d{4}-\d\d?-\d\d?)( |$)', 1) AS DATE) AS event_date,
       CASE WHEN regexp_full_match(concept_similarity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(number) THEN number ELSE 0 END AS similarity,
       CASE isvalid WHEN '1' THEN 'ADD' WHEN '0' THEN 'REMOVE' ELSE coalesce(isvalid, '') END AS status,
       CASE WHEN coalesce(code, '') = '' THEN 'missing_code'
            WHEN date_text != '' AND event_date IS NULL THEN 'bad_date' END AS fault
FROM records
