-- uses: dated_events
SELECT concept, symbol, symbol_name, event_date, similarity, status = 'ADD' AS is_member
FROM dated_events
WHERE event_date <= DATE '2023-12-31'
QUALIFY row_number() OVER (PARTITION BY concept, symbol ORDER BY event_date DESC, seq DESC) = 1
