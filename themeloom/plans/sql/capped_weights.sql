-- Going down from the largest stock, the first that fits under the cap fixes the scale for the rest.
-- uses: month_end_exposures
WITH weights AS (
    SELECT *, exposure / sum(exposure) OVER basket AS raw_weight
    FROM month_end_exposures
    WINDOW basket AS (PARTITION BY concept, month_end)
    QUALIFY count(*) OVER basket > 10
), scales AS (
    SELECT *, row_number() OVER by_size AS place,
           (1 - 0.1::DOUBLE * (place - 1))
           / sum(raw_weight) OVER (by_size ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS scale
    FROM weights
    WINDOW by_size AS (PARTITION BY concept, month_end ORDER BY raw_weight DESC, symbol)
)
SELECT concept, month_end, symbol, raw_weight,
       least(0.1, raw_weight * arg_min(scale, place) FILTER (scale * raw_weight <= 0.1)
                               OVER (PARTITION BY concept, month_end)) AS capped_weight
FROM scales
