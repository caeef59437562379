-- The as-of index with day numbers and daily growth factors.
-- uses: concept_return_index_asof, trading_days
SELECT *, greatest(1 + weighted_return / 100, 0) AS factor, greatest(1 + market_return / 100, 0) AS market_factor
FROM concept_return_index_asof JOIN trading_days USING (trade_date)
