WITH RECURSIVE steps AS (
    SELECT range_id, start_date AS day, end_date FROM date_ranges
    UNION ALL
    SELECT range_id, date_trunc('month', day)::DATE + 32, end_date FROM steps WHERE day <= end_date
)
SELECT range_id, last_day(day) AS month_end FROM steps WHERE day <= end_date
