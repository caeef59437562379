-- Every concept of the log on every trading day.
-- uses: trading_days
SELECT concept, unnest((SELECT list(trade_date) FROM trading_days)) AS trade_date
FROM (SELECT DISTINCT concept FROM membership_log)
