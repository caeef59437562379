-- uses: accepted_heat
WITH on_time AS (
    SELECT * FROM accepted_heat
    WINDOW earlier AS (PARTITION BY concept_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (max(trade_date) OVER earlier >= trade_date) IS NOT TRUE
), banded AS (
    SELECT *, CASE WHEN count(hot_index) OVER recent < 20 THEN NULL
                   WHEN min(hot_index) OVER recent = max(hot_index) OVER recent THEN hot_index
                   ELSE avg(hot_index) OVER recent + 2 * stddev_samp(hot_index) OVER recent END AS band
    FROM on_time
    WINDOW recent AS (PARTITION BY concept_id ORDER BY trade_date ROWS 19 PRECEDING)
)
SELECT concept_id, trade_date,
       last_value(concept_index IGNORE NULLS) OVER series AS concept_index, hot_index,
       if(lag(hot_index < band) OVER series AND hot_index > band, 1, 0) AS signal
FROM banded
WINDOW series AS (PARTITION BY concept_id ORDER BY trade_date)
