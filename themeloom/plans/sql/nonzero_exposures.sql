-- uses: active_similarity
SELECT concept, symbol, exposure, valid_from, coalesce(valid_to - 1, DATE '9999-12-31') AS valid_through
FROM active_similarity
WHERE exposure != 0
