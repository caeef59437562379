-- uses: dated_events
SELECT DISTINCT concept, symbol, event_date, status FROM dated_events WHERE status IN ('ADD', 'REMOVE')
