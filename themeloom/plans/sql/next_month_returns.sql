-- uses: daily_returns
SELECT last_day(trade_date - INTERVAL 1 MONTH) AS month_end, symbol, sum(pct_chg) AS forward_return
FROM daily_returns
GROUP BY 1, 2
