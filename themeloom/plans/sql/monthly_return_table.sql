-- uses: index_growth
WITH gains AS (
    SELECT concept, coalesce('m' || strftime(trade_date, '%m'), 'full_year') AS period,
           100 * (product(factor) - 1) AS gain
    FROM index_growth
    GROUP BY concept, ROLLUP (strftime(trade_date, '%m'))
)
SELECT * FROM gains
PIVOT (max(gain) FOR period IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11',
                                'm12', 'full_year') GROUP BY concept)
