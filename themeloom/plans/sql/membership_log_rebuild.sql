-- uses: concept_id_lookup
WITH renamed AS (
    SELECT coalesce(current_name, concept) AS name, concept AS original_name, symbol, event_date, seq,
           CASE status WHEN '纳入' THEN 'ADD' WHEN '剔除' THEN 'REMOVE' ELSE status END AS status,
           updated_at::DATE AS day, day = max(day) OVER (PARTITION BY name) AS is_kept
    FROM membership_log LEFT JOIN concept_id_lookup USING (concept)),
pairs AS (
    SELECT name, arg_max(status = 'ADD', (event_date, seq)) AS was_member,
           coalesce(arg_max(status = 'ADD', (event_date, seq)) FILTER (is_kept), false) AS is_member
    FROM renamed
    WHERE event_date <= DATE '2023-12-31'
    GROUP BY name, symbol)
SELECT name AS concept, count(DISTINCT original_name) AS n_names, max(day) AS refresh_date,
       count(*) FILTER (is_kept) AS n_kept, count(*) FILTER (NOT is_kept) AS n_archived,
       count(DISTINCT (symbol, event_date, status))
           - count(DISTINCT (symbol, event_date, status)) FILTER (is_kept) AS n_withdrawn,
       (SELECT count(*) FROM pairs WHERE pairs.name = renamed.name AND is_member > was_member) AS n_gained,
       (SELECT count(*) FROM pairs WHERE pairs.name = renamed.name AND is_member < was_member) AS n_lost
FROM renamed
GROUP BY name
