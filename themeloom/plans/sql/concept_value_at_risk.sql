-- uses: nonzero_exposures, trading_days
WITH weights AS (
    SELECT concept, trade_date, day_no, symbol,
           exposure / nullif(sum(exposure) OVER (PARTITION BY concept, day_no), 0) AS weight
    FROM nonzero_exposures JOIN trading_days ON trade_date BETWEEN valid_from AND valid_through
    WHERE day_no > 100
), replays AS (
    SELECT concept, trade_date, symbol, weight, days_back, day_no - days_back AS day_no
    FROM weights, range(101) AS scenarios(days_back)
    WHERE weight IS NOT NULL
), losses AS (
    SELECT concept, replays.trade_date, days_back, -coalesce(sum(weight * pct_chg), 0) AS loss
    FROM replays LEFT JOIN (FROM daily_returns JOIN trading_days USING (trade_date)) USING (symbol, day_no)
    GROUP BY ALL
)
SELECT concept, trade_date,
       list_min(max(loss, 5) FILTER (days_back > 0)) AS value_at_risk,
       list_avg(max(loss, 5) FILTER (days_back > 0)) AS expected_shortfall,
       max(loss) FILTER (days_back = 0) AS actual_loss,
       actual_loss - value_at_risk > 1e-9 AS is_breach
FROM losses
GROUP BY concept, trade_date
