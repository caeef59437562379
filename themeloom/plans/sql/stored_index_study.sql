-- uses: concept_return_index, concept_heat_index
SELECT range_id, trade_date, weighted_return,
       100 * (product(if(weighted_return < -100, 0, 1 + weighted_return / 100))
              OVER (PARTITION BY range_id ORDER BY trade_date) - 1) AS total_return,
       concept_index, hot_index, signal
FROM concept_return_index
FULL JOIN (FROM concept_heat_index QUALIFY seq = max(seq) OVER (PARTITION BY concept, trade_date))
USING (concept, trade_date)
JOIN date_ranges USING (concept)
WHERE trade_date BETWEEN coalesce(start_date, trade_date) AND coalesce(end_date, trade_date)
