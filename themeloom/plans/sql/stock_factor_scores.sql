-- uses: month_end_exposures, concept_return_index_asof, concept_heat_index
SELECT month_end, symbol, count(*) AS n_concepts,
       sum(exposure * coalesce(month_return, 0)) / sum(exposure) AS momentum,
       sum(exposure * coalesce(month_signals, 0)) / sum(exposure) AS attention
FROM month_end_exposures
LEFT JOIN (SELECT concept, last_day(trade_date) AS month_end, sum(weighted_return) AS month_return
           FROM concept_return_index_asof GROUP BY 1, 2) USING (concept, month_end)
LEFT JOIN (SELECT concept, last_day(trade_date) AS month_end, sum(signal) AS month_signals
           FROM concept_heat_index GROUP BY 1, 2) USING (concept, month_end)
GROUP BY month_end, symbol
