-- uses: feed_events
SELECT * EXCLUDE (arrival) FROM feed_events
