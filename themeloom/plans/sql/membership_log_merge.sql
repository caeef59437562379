-- uses: membership_log_compact, membership_normalize
WITH source AS (
    SELECT * FROM membership_normalize
    WHERE reject_reason IS NULL AND event_date IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY concept, symbol, event_date, status)
)
SELECT concept, symbol, event_date, status,
       if(s.seq IS NULL, t.symbol_name, s.symbol_name) AS symbol_name,
       if(s.seq IS NULL, t.similarity, s.similarity) AS similarity,
       CASE WHEN t.n_copies IS NULL THEN 'inserted' WHEN s.seq IS NULL THEN 'retained'
            WHEN s.symbol_name IS DISTINCT FROM t.symbol_name OR s.similarity != t.similarity THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM membership_log_compact t FULL JOIN source s USING (concept, symbol, event_date, status)
