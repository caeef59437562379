-- uses: dated_events, trading_days, daily_returns
WITH events AS (
    SELECT symbol, status, min(day_no) AS day_zero
    FROM (SELECT DISTINCT symbol, event_date, status FROM dated_events
          WHERE year(event_date) = 2023 AND status IN ('ADD', 'REMOVE'))
    JOIN trading_days ON trade_date >= event_date
    GROUP BY symbol, status, event_date
)
SELECT status, (day_no - day_zero)::INT AS day_offset, count(*) AS n_events,
       avg(pct_chg - market_return) AS mean_excess
FROM events JOIN daily_returns USING (symbol) JOIN trading_days USING (trade_date)
WHERE day_no - day_zero BETWEEN -5 AND 10
GROUP BY 1, 2
