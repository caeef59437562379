-- uses: concept_days, member_returns
SELECT concept, trade_date,
       coalesce(sum(exposure * pct_chg) / nullif(sum(exposure), 0), 0) AS weighted_return,
       coalesce(sum(exposure) FILTER (pct_chg IS NOT NULL) / nullif(sum(exposure), 0), 0) AS priced_weight,
       count(exposure) AS n_members
FROM concept_days LEFT JOIN member_returns USING (concept, trade_date)
GROUP BY concept, trade_date
