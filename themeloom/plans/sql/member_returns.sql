-- Each concept's exposures on each trading day itself, with the stock's return if it has one.
-- uses: trading_days, nonzero_exposures, daily_returns
SELECT concept, trade_date, symbol, exposure, pct_chg
FROM trading_days
JOIN nonzero_exposures ON trade_date BETWEEN valid_from AND valid_through
LEFT JOIN daily_returns USING (trade_date, symbol)
