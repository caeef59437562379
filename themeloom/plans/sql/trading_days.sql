-- uses: daily_returns
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no, avg(pct_chg) AS market_return
FROM daily_returns
GROUP BY trade_date
