-- uses: dated_events, month_ends
WITH pairs AS (
    SELECT month_end AS record_date, concept, symbol,
           bool_or(status = 'ADD') AND NOT bool_or(status = 'REMOVE') AS never_removed,
           last(status ORDER BY event_date, seq) AS last_status
    FROM dated_events JOIN month_ends ON event_date <= month_end
    GROUP BY month_end, concept, symbol
)
SELECT 'concept_stocks' AS map_name, record_date, concept AS map_key,
       coalesce(string_agg(symbol, ',' ORDER BY symbol) FILTER (never_removed), '') AS members,
       count(*) FILTER (never_removed) AS n_members
FROM pairs
GROUP BY record_date, concept
UNION ALL
SELECT 'stock_concepts', record_date, symbol, string_agg(concept, ',' ORDER BY concept), count(*)
FROM pairs
WHERE last_status = 'ADD'
GROUP BY record_date, symbol
