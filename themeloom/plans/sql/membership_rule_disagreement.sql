-- uses: dated_events
SELECT concept, symbol,
       bool_or(status = 'ADD') AND NOT bool_or(status = 'REMOVE') AS by_never_removed,
       last(status ORDER BY event_date, seq) = 'ADD' AS by_latest,
       count(*) FILTER (status = 'ADD') > count(*) FILTER (status = 'REMOVE') AS by_net_count
FROM dated_events
WHERE event_date <= DATE '2023-12-31'
GROUP BY concept, symbol
HAVING by_never_removed::INT + by_latest::INT + by_net_count::INT IN (1, 2)
