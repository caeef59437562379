-- uses: dated_events
SELECT concept, symbol, event_date, status,
       arg_max_null(symbol_name, seq) AS symbol_name, arg_max(similarity, seq) AS similarity,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen, count(*) AS n_copies
FROM dated_events
GROUP BY concept, symbol, event_date, status
