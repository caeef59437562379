-- uses: typed_heat, catalog_ingest
WITH banded AS (
    SELECT *, CASE WHEN count(hot_index) OVER recent < 20 THEN NULL
                   WHEN min(hot_index) OVER recent = max(hot_index) OVER recent THEN hot_index
                   ELSE avg(hot_index) OVER recent + 2 * stddev_samp(hot_index) OVER recent END AS band
    FROM typed_heat
    JOIN (SELECT concept, last(concept_id ORDER BY response_id, item_no) AS concept_id
          FROM catalog_ingest GROUP BY concept) USING (concept_id)
    WHERE response_id IS NOT NULL AND reject_reason IS NULL
    WINDOW recent AS (PARTITION BY concept ORDER BY trade_date, response_id, item_no ROWS 19 PRECEDING)
)
SELECT concept, response_id, item_no, trade_date,
       last_value(concept_index IGNORE NULLS) OVER series AS concept_index, hot_index,
       if(lag(hot_index < band) OVER series AND hot_index > band, 1, 0) AS signal
FROM banded
WINDOW series AS (PARTITION BY concept ORDER BY trade_date, response_id, item_no)
