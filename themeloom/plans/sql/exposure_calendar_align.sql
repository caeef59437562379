-- uses: trading_days, nonzero_exposures
WITH anchored AS (
    SELECT trade_date, max(event_date) OVER (ORDER BY trade_date) AS anchor
    FROM trading_days LEFT JOIN (SELECT DISTINCT event_date FROM membership_log) ON event_date = trade_date
)
SELECT concept, trade_date, symbol, exposure
FROM anchored JOIN nonzero_exposures ON anchor BETWEEN valid_from AND valid_through
