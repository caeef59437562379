-- Every object in the payload array of every ok response.
-- uses: classified_responses, response_triage
WITH payloads AS (
    SELECT t.*,
           CASE WHEN t.endpoint = 'constituents' THEN json_extract(document, '$.data.symbols[*]')
                ELSE json_extract(document, '$.data[*]') END AS items
    FROM response_triage t JOIN classified_responses USING (response_id)
    WHERE t.outcome = 'ok'
)
SELECT *
FROM (SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item
      FROM payloads)
WHERE json_type(item) = 'OBJECT'
