-- uses: index_growth
WITH levels AS (
    SELECT range_id, trade_date, weighted_return,
           product(factor) OVER (PARTITION BY range_id ORDER BY trade_date) AS level
    FROM date_ranges JOIN index_growth USING (concept)
    WHERE (start_date IS NULL OR trade_date >= start_date) AND (end_date IS NULL OR trade_date <= end_date)
), paths AS (
    SELECT *, greatest(1, max(level) OVER (PARTITION BY range_id ORDER BY trade_date)) AS peak FROM levels
)
SELECT range_id, count(level) AS n_days, 100 * (arg_max(level, trade_date) - 1) AS total_return,
       stddev_samp(weighted_return) AS volatility, max(1 - level / peak) AS max_drawdown
FROM date_ranges LEFT JOIN paths USING (range_id)
GROUP BY range_id
