-- uses: membership_daily_change
SELECT concept, symbol, event_date AS valid_from, lead(event_date) OVER pair AS valid_to, delta,
       (sum(delta) OVER pair)::BIGINT AS net_count, similarity, if(net_count > 0, similarity, 0) AS exposure
FROM membership_daily_change
WINDOW pair AS (PARTITION BY concept, symbol ORDER BY event_date)
