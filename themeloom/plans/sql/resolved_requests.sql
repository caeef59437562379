-- uses: concept_id_lookup
WITH parts AS (
    SELECT *, coalesce(date_range, '1week') AS text,
           regexp_extract(text, '^(\d{1,3})(week|month|year)$', ['n', 'unit']) AS back,
           regexp_extract(text, '^(\d{4}-\d\d?-\d\d?)~(\d{4}-\d\d?-\d\d?)$', ['first', 'last']) AS ends
    FROM heat_requests LEFT JOIN concept_id_lookup USING (concept)
)
SELECT request_id, concept, concept_id, text,
       CASE WHEN text IN ('all', 'real') THEN '-infinity'::DATE
            WHEN try_cast(back.n AS INT) > 0 THEN (as_of - try_cast(text AS INTERVAL))::DATE + 1
            ELSE try_cast(ends.first AS DATE) END AS from_date,
       CASE WHEN text = 'all' THEN 'infinity'::DATE
            WHEN text LIKE '%~%' THEN try_cast(ends.last AS DATE)
            ELSE as_of END AS to_date,
       CASE WHEN from_date IS NULL OR to_date IS NULL THEN 'bad_range'
            WHEN concept_id IS NULL THEN 'unknown_concept' ELSE 'ok' END AS outcome
FROM parts
