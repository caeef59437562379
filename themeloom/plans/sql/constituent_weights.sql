-- uses: exposure_calendar_align, daily_returns
SELECT concept, trade_date, symbol, exposure / total AS weight, pct_chg,
       coalesce(weight * pct_chg, 0) AS contribution
FROM (SELECT *, sum(exposure) OVER (PARTITION BY concept, trade_date) AS total FROM exposure_calendar_align)
LEFT JOIN daily_returns USING (trade_date, symbol)
WHERE total != 0
