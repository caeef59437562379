SELECT trade_date, symbol, avg(pct_chg) AS pct_chg, count(*) AS n_values
FROM stock_returns
WHERE year(trade_date) = 2023 AND symbol IS NOT NULL AND isfinite(pct_chg)
GROUP BY trade_date, symbol
