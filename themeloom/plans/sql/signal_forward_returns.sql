-- uses: breakout_days, index_growth
WITH later_days AS (
    SELECT *, row_number() OVER (PARTITION BY concept, signal_date ORDER BY trade_date) AS days_after
    FROM breakout_days JOIN index_growth USING (concept)
    WHERE trade_date > signal_date
)
SELECT concept, signal_date, horizon,
       100 * (product(factor) - 1) AS concept_return, 100 * (product(market_factor) - 1) AS market_return
FROM later_days JOIN (VALUES (1), (5), (20)) AS horizons(horizon) ON days_after <= horizon
GROUP BY concept, signal_date, horizon
HAVING count(*) = horizon
