-- uses: dated_events
SELECT concept, symbol FROM dated_events WHERE event_date <= DATE '2023-12-31' AND status = 'ADD'
EXCEPT
SELECT concept, symbol FROM dated_events WHERE event_date <= DATE '2023-12-31' AND status = 'REMOVE'
