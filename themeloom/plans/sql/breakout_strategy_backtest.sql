-- uses: breakout_days, trading_days, nonzero_exposures, daily_returns
WITH signalled AS (
    SELECT DISTINCT concept, trade_date, day_no
    FROM breakout_days JOIN trading_days ON trade_date > signal_date
    QUALIFY row_number() OVER (PARTITION BY concept, signal_date ORDER BY trade_date) <= 5),
shares AS (
    SELECT day_no, concept, symbol, exposure / sum(exposure) OVER held AS share
    FROM signalled JOIN nonzero_exposures USING (concept)
    WHERE exposure > 0 AND trade_date - 1 BETWEEN valid_from AND valid_through
    WINDOW held AS (PARTITION BY concept, day_no)
    QUALIFY count(*) OVER held > 10),
weights AS (
    SELECT day_no, symbol, n_concepts, sum(share) / n_concepts AS weight
    FROM (SELECT *, count(DISTINCT concept) OVER (PARTITION BY day_no) AS n_concepts FROM shares)
    GROUP BY day_no, symbol, n_concepts)
SELECT trade_date, coalesce(max(n_concepts), 0) AS n_concepts, count(weight) AS n_stocks,
       coalesce(sum(weight * pct_chg), 0) AS portfolio_return,
       sum(abs(coalesce(weight, 0) - coalesce(previous, 0))) AS turnover,
       1000 * product(greatest(1 + coalesce(sum(weight * pct_chg), 0) / 100, 0))
           OVER (ORDER BY trade_date) AS portfolio_level
FROM weights
FULL JOIN (SELECT day_no + 1 AS day_no, symbol, weight AS previous FROM weights) USING (day_no, symbol)
RIGHT JOIN trading_days USING (day_no)
LEFT JOIN daily_returns USING (trade_date, symbol)
GROUP BY trade_date
