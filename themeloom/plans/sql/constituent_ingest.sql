-- uses: fetched_constituents
SELECT * EXCLUDE (batch_id, is_current) FROM fetched_constituents WHERE is_current
