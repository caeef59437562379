-- uses: constituent_weights
SELECT concept, month_end,
       (row_number() OVER (PARTITION BY concept, month_end ORDER BY round(abs(contribution), 9) DESC, symbol))::INT
       AS place,
       symbol, contribution, n_days
FROM (SELECT concept, last_day(trade_date) AS month_end, symbol, sum(contribution) AS contribution,
             count(*) AS n_days
      FROM constituent_weights GROUP BY 1, 2, 3)
QUALIFY place <= 5
