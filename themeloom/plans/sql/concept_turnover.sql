-- uses: dated_events, month_ends
WITH pairs AS (
    SELECT concept, month_end,
           last(status ORDER BY event_date, seq) FILTER (event_date < date_trunc('month', month_end))
           IS NOT DISTINCT FROM 'ADD' AS at_start,
           last(status ORDER BY event_date, seq) = 'ADD' AS at_end
    FROM dated_events JOIN month_ends ON event_date <= month_end
    GROUP BY concept, month_end, symbol
)
SELECT concept, month_end, count(*) FILTER (at_start) AS n_start, count(*) FILTER (at_end) AS n_end,
       count(*) FILTER (at_end AND NOT at_start) AS n_joined, count(*) FILTER (at_start AND NOT at_end) AS n_left,
       (n_joined + n_left) / (n_start + n_end) AS turnover
FROM pairs
WHERE at_start OR at_end
GROUP BY concept, month_end
