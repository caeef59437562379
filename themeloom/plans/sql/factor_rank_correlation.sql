-- uses: stock_factor_scores, next_month_returns
WITH pairs AS (
    SELECT month_end, unnest(['momentum', 'attention']) AS factor_name,
           round(unnest([momentum, attention]), 9) AS x, round(forward_return, 9) AS y
    FROM stock_factor_scores JOIN next_month_returns USING (month_end, symbol)
), ranks AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
              (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY month_end, factor_name ORDER BY x),
           by_y AS (PARTITION BY month_end, factor_name ORDER BY y)
)
SELECT month_end, factor_name, count(*) AS n_stocks,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x_rank, y_rank), NULL) AS rank_correlation
FROM ranks
GROUP BY month_end, factor_name
