-- uses: nonzero_exposures
WITH means AS (
    SELECT trade_date, symbol, avg(pct_chg) AS pct_chg
    FROM stock_returns
    WHERE symbol IS NOT NULL AND isfinite(pct_chg)
    GROUP BY trade_date, symbol
)
SELECT concept, trade_date, coalesce(sum(exposure * pct_chg) / nullif(sum(exposure), 0), 0) AS weighted_return,
       count(pct_chg) AS n_priced, count(*) FILTER (pct_chg > 1e-9) AS n_up,
       count(*) FILTER (pct_chg < -1e-9) AS n_down
FROM (SELECT DISTINCT trade_date FROM means)
JOIN nonzero_exposures ON trade_date BETWEEN valid_from AND valid_through
LEFT JOIN means USING (trade_date, symbol)
GROUP BY concept, trade_date
HAVING n_priced > 0
