-- uses: concept_days, exposure_calendar_align, daily_returns
SELECT concept, trade_date,
       coalesce(sum(exposure * pct_chg) / nullif(sum(exposure), 0), 0) AS weighted_return,
       count(exposure) AS n_members
FROM concept_days
LEFT JOIN exposure_calendar_align USING (concept, trade_date)
LEFT JOIN daily_returns USING (trade_date, symbol)
GROUP BY concept, trade_date
