-- uses: dated_events
SELECT concept, symbol, event_date,
       count(*) FILTER (status = 'ADD') - count(*) FILTER (status = 'REMOVE') AS delta,
       avg(similarity) AS similarity
FROM dated_events
GROUP BY concept, symbol, event_date
