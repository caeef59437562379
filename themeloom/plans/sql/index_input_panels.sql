-- uses: daily_returns, trading_days, active_similarity
WITH cells AS (
    SELECT 'returns' AS matrix_name, '' AS concept, symbol, trade_date AS day, pct_chg AS value
    FROM (SELECT symbol, unnest((SELECT list(trade_date) FROM trading_days)) AS trade_date
          FROM (SELECT DISTINCT symbol FROM daily_returns))
    LEFT JOIN daily_returns USING (symbol, trade_date)
    UNION ALL
    SELECT 'exposures', concept, symbol, valid_from, exposure
    FROM (SELECT concept, symbol, unnest((SELECT list(DISTINCT valid_from) FROM active_similarity)) AS valid_from
          FROM (SELECT DISTINCT concept, symbol FROM active_similarity))
    ASOF LEFT JOIN active_similarity USING (concept, symbol, valid_from))
SELECT matrix_name, concept, symbol, last_day(day) AS month_end,
       count(value) AS n_values, count(*) - count(value) AS n_missing, sum(value) AS value_sum
FROM cells
GROUP BY ALL
HAVING count(value) > 0
