-- uses: dated_events
WITH days AS (
    SELECT * FROM dated_events QUALIFY seq = max(seq) OVER (PARTITION BY concept, symbol, event_date)
), stays AS (
    SELECT *, min(if(status = 'ADD', NULL, event_date)) OVER (pair ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
              AS left_on
    FROM days
    WINDOW pair AS (PARTITION BY concept, symbol ORDER BY event_date)
    QUALIFY status = 'ADD' AND lag(status) OVER pair IS DISTINCT FROM 'ADD'
)
SELECT concept, symbol, (row_number() OVER (PARTITION BY concept, symbol ORDER BY event_date))::INT AS spell_no,
       event_date AS joined_on, left_on, similarity AS entry_similarity, (left_on - event_date)::INT AS n_days
FROM stays
