-- uses: concept_heat_index, trading_days, index_growth
WITH heats AS (
    SELECT concept, day_no, arg_max_null(hot_index, seq) AS heat
    FROM concept_heat_index JOIN trading_days USING (trade_date)
    GROUP BY concept, day_no
    HAVING heat > 0
), changes AS (
    SELECT concept, day_no AS heat_day, ln(heat / previous) AS change, unnest(range(-3, 4))::INT AS lag_days
    FROM heats JOIN (SELECT concept, day_no + 1 AS day_no, heat AS previous FROM heats) USING (concept, day_no)
)
SELECT concept, lag_days, count(*) AS n_days,
       if(max(change) - min(change) >= 1e-9 AND max(weighted_return) - min(weighted_return) >= 1e-9,
          corr(change, weighted_return), NULL) AS correlation
FROM changes JOIN index_growth USING (concept)
WHERE day_no = heat_day + lag_days AND n_members > 0
GROUP BY concept, lag_days
HAVING count(*) >= 20
