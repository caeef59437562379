-- uses: current_members, daily_returns, concept_return_index_asof
WITH fits AS (
    SELECT concept, symbol, count(*) AS n_days,
           regr_slope(pct_chg, weighted_return) AS beta, corr(pct_chg, weighted_return) AS correlation,
           count(*) >= 20 AND max(pct_chg) - min(pct_chg) >= 1e-9
           AND max(weighted_return) - min(weighted_return) >= 1e-9 AS is_defined
    FROM current_members
    JOIN daily_returns USING (symbol)
    JOIN concept_return_index_asof USING (concept, trade_date)
    WHERE n_members > 0
    GROUP BY concept, symbol
)
SELECT concept, symbol, similarity, coalesce(n_days, 0) AS n_days,
       if(is_defined, beta, NULL) AS beta, if(is_defined, correlation, NULL) AS correlation
FROM current_members LEFT JOIN fits USING (concept, symbol)
