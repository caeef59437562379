-- uses: dated_events
SELECT symbol, string_agg(concept, ',' ORDER BY concept) AS concepts, count(*) AS n_concepts
FROM (SELECT concept, symbol FROM dated_events GROUP BY 1, 2 HAVING last(status ORDER BY event_date, seq) = 'ADD')
GROUP BY symbol
