-- uses: resolved_requests, requested_heat
SELECT request_id, outcome, count(seq) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM resolved_requests LEFT JOIN requested_heat USING (request_id)
GROUP BY request_id, outcome
