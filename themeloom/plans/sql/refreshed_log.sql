-- The log with the feed's events appended.
-- uses: feed_events
SELECT * FROM main.membership_log
UNION ALL BY NAME
SELECT * EXCLUDE (arrival), arrival + (SELECT coalesce(max(seq), 0) FROM main.membership_log) AS seq
FROM feed_events
