-- uses: concept_return_index_asof, member_returns
WITH loads AS (
    SELECT trade_date, symbol,
           avg(pct_chg) FILTER (loaded_at < TIMESTAMP '2023-12-01') AS early_return,
           bool_or(loaded_at >= TIMESTAMP '2023-12-01') AS has_late_row
    FROM stock_returns
    WHERE symbol IS NOT NULL AND isfinite(pct_chg)
    GROUP BY trade_date, symbol
), first_build AS (
    SELECT concept, trade_date, sum(exposure * early_return) / nullif(sum(exposure), 0) AS early_index,
           bool_or(has_late_row) AS is_restated
    FROM member_returns LEFT JOIN loads USING (trade_date, symbol)
    GROUP BY concept, trade_date
)
SELECT concept, trade_date, weighted_return,
       CASE WHEN was_trading_day THEN coalesce(early_index, 0) END AS previous_return,
       CASE WHEN NOT was_trading_day THEN 'new' WHEN is_restated THEN 'restated' ELSE 'kept' END AS change_kind
FROM concept_return_index_asof
JOIN (SELECT trade_date, count(early_return) > 0 AS was_trading_day FROM loads GROUP BY 1) USING (trade_date)
LEFT JOIN first_build USING (concept, trade_date)
