-- uses: membership_normalize
WITH all_rows AS (
    SELECT concept, 'old' AS kind FROM membership_log
    UNION ALL
    SELECT concept,
           CASE WHEN length(symbol) > 9 OR length(symbol_name) > 30 OR length(concept) > 30 OR length(status) > 50
                THEN 'wide' ELSE 'new' END
    FROM membership_normalize
    WHERE reject_reason IS NULL
)
SELECT concept, count(*) FILTER (kind = 'old') AS n_before, count(*) FILTER (kind = 'new') AS n_appended,
       count(*) FILTER (kind = 'wide') AS n_too_wide, n_before + n_appended AS n_after
FROM all_rows
GROUP BY concept
