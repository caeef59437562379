WITH log AS (
    SELECT * REPLACE (CASE status WHEN '纳入' THEN 'ADD' WHEN '剔除' THEN 'REMOVE' ELSE status END AS status),
           updated_at::DATE AS refresh_date
    FROM membership_log
), refreshes AS (
    SELECT refresh_date, count(*) AS n_rows, list(DISTINCT concept) AS concepts,
           count(*) FILTER (copy_no = 1) AS n_new_events,
           count(*) FILTER (event_date IS NULL) AS n_undated,
           count(*) FILTER (status NOT IN ('ADD', 'REMOVE')) AS n_odd_status
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY concept, symbol, event_date, status ORDER BY updated_at) AS copy_no
          FROM log)
    GROUP BY refresh_date
)
SELECT refresh_date, n_rows, len(concepts) AS n_concepts,
       coalesce(len(previous) - len(list_intersect(previous, concepts)), 0) AS n_lost_concepts,
       n_new_events, n_undated, n_odd_status
FROM (SELECT *, lag(concepts) OVER (ORDER BY refresh_date) AS previous FROM refreshes)
