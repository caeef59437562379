-- uses: dated_events, month_ends
SELECT month_end AS record_date, concept, symbol,
       coalesce(last(status ORDER BY event_date, seq) FILTER (updated_at::DATE <= month_end) = 'ADD', false)
       AS member_then,
       last(status ORDER BY event_date, seq) = 'ADD' AS member_now
FROM dated_events JOIN month_ends ON event_date <= month_end
WHERE month_end >= (SELECT min(updated_at)::DATE FROM membership_log)
GROUP BY month_end, concept, symbol
HAVING member_then != member_now
