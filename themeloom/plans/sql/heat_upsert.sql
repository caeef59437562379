-- uses: typed_heat
WITH sides AS (
    SELECT * FROM typed_heat
    WHERE reject_reason IS NULL AND concept_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY concept_id, trade_date, seq IS NULL
                               ORDER BY seq DESC, response_id DESC, item_no DESC) = 1
)
SELECT concept_id, trade_date,
       if(s.item_no IS NULL, t.hot_index, s.hot_index) AS hot_index,
       if(s.item_no IS NULL, t.concept_index, s.concept_index) AS concept_index,
       CASE WHEN t.seq IS NULL THEN 'inserted' WHEN s.item_no IS NULL THEN 'retained'
            WHEN s.hot_index IS DISTINCT FROM t.hot_index OR s.concept_index IS DISTINCT FROM t.concept_index
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (FROM sides WHERE seq IS NOT NULL) t FULL JOIN (FROM sides WHERE seq IS NULL) s USING (concept_id, trade_date)
