-- The dated log rows, with one spelling per status.
SELECT * REPLACE (CASE status WHEN '纳入' THEN 'ADD' WHEN '剔除' THEN 'REMOVE' ELSE status END AS status)
FROM membership_log
WHERE event_date IS NOT NULL
