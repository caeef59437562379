-- uses: active_similarity
SELECT concept, symbol, valid_from AS event_date, net_count, net_count > 0 AS is_active FROM active_similarity
