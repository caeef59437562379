-- uses: stock_factor_scores, next_month_returns
WITH fifths AS (
    SELECT month_end, symbol,
           (5 * (row_number() OVER (PARTITION BY month_end ORDER BY round(momentum, 9), symbol) - 1)
            // count(*) OVER (PARTITION BY month_end) + 1)::INT AS quintile
    FROM stock_factor_scores
)
SELECT month_end, quintile, count(*) AS n_stocks, count(*) FILTER (stayed IS NULL) AS n_entered,
       avg(forward_return) AS mean_return
FROM fifths
LEFT JOIN (SELECT last_day(month_end + 1) AS month_end, symbol, quintile, true AS stayed FROM fifths)
USING (month_end, symbol, quintile)
LEFT JOIN next_month_returns USING (month_end, symbol)
GROUP BY month_end, quintile
