-- uses: refreshed_log as membership_log, concept_stocks, concept_return_index, refresh_heat_from_feed
SELECT concept, coalesce(n_events, 0) AS n_events, coalesce(n_stocks, 0) AS n_stocks,
       coalesce(n_signals, 0)::BIGINT AS n_signals, mean_return
FROM (SELECT concept, count(*) AS n_events FROM membership_log GROUP BY 1)
FULL JOIN (SELECT concept, sum(signal) AS n_signals FROM refresh_heat_from_feed GROUP BY 1) USING (concept)
LEFT JOIN concept_stocks USING (concept)
LEFT JOIN (SELECT concept, avg(weighted_return) AS mean_return FROM concept_return_index GROUP BY 1)
USING (concept)
