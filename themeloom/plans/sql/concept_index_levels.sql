-- uses: index_growth
SELECT *, greatest(1000, max(index_level) OVER (PARTITION BY concept ORDER BY trade_date)) AS peak_level,
       1 - index_level / peak_level AS drawdown
FROM (SELECT concept, trade_date,
             1000 * product(factor) OVER (PARTITION BY concept ORDER BY trade_date) AS index_level
      FROM index_growth)
