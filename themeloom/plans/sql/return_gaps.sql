-- uses: daily_returns, trading_days
SELECT symbol, min(d.trade_date) AS gap_start, max(d.trade_date) AS gap_end, count(*) AS n_days,
       pct_chg AS resume_return
FROM (SELECT *, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS last_seen
      FROM daily_returns) r
JOIN trading_days d ON d.trade_date > last_seen AND d.trade_date < r.trade_date
GROUP BY symbol, r.trade_date, pct_chg
