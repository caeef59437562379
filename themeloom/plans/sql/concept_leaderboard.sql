-- uses: index_growth
WITH lists AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date, side
                                 ORDER BY if(side = 'best', -1, 1) * round(weighted_return, 9), concept) AS place
    FROM (SELECT *, unnest(['best', 'worst']) AS side FROM index_growth WHERE n_members > 10)
    QUALIFY place <= 10
)
SELECT trade_date, side, place::INT AS place, concept, weighted_return,
       (row_number() OVER (PARTITION BY side, concept, run ORDER BY day_no))::INT AS streak
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY side, concept ORDER BY day_no) AS run FROM lists)
