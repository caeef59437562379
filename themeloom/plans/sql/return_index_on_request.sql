-- uses: nonzero_exposures
WITH quotes AS (
    SELECT trade_date, symbol, avg(pct_chg) AS pct_chg
    FROM stock_returns
    WHERE trade_date IS NOT NULL AND symbol IS NOT NULL AND isfinite(pct_chg)
    GROUP BY ALL),
request_days AS (
    SELECT range_id, concept, trade_date,
           max(if(trade_date IN (SELECT event_date FROM membership_log), trade_date, NULL))
               OVER (PARTITION BY range_id ORDER BY trade_date) AS anchor
    FROM date_ranges
    JOIN (SELECT DISTINCT trade_date FROM quotes)
      ON trade_date BETWEEN coalesce(start_date, trade_date) AND coalesce(end_date, trade_date)
    WHERE concept IN (SELECT concept FROM membership_log))
SELECT range_id, days.concept, days.trade_date,
       coalesce(sum(exposure * pct_chg) / nullif(sum(exposure), 0), 0) AS weighted_return,
       count(exposure) AS n_members
FROM request_days AS days
LEFT JOIN nonzero_exposures AS held ON held.concept = days.concept AND anchor BETWEEN valid_from AND valid_through
LEFT JOIN quotes ON quotes.trade_date = days.trade_date AND quotes.symbol = held.symbol
GROUP BY ALL
