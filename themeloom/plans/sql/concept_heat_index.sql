-- uses: accepted_heat, concept_id_lookup
WITH banded AS (
    SELECT *, CASE WHEN count(hot_index) OVER recent < 20 THEN NULL
                   WHEN min(hot_index) OVER recent = max(hot_index) OVER recent THEN hot_index
                   ELSE avg(hot_index) OVER recent + 2 * stddev_samp(hot_index) OVER recent END AS band
    FROM accepted_heat JOIN concept_id_lookup USING (concept_id)
    WHERE year(trade_date) = 2023
    WINDOW recent AS (PARTITION BY concept ORDER BY trade_date, seq ROWS 19 PRECEDING)
)
SELECT concept, seq, trade_date,
       last_value(concept_index IGNORE NULLS) OVER series AS concept_index, hot_index,
       if(lag(hot_index < band) OVER series AND hot_index > band, 1, 0) AS signal
FROM banded
WINDOW series AS (PARTITION BY concept ORDER BY trade_date, seq)
