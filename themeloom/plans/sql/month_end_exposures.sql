-- uses: nonzero_exposures, month_ends
SELECT concept, month_end, symbol, exposure
FROM nonzero_exposures JOIN month_ends ON month_end BETWEEN valid_from AND valid_through
WHERE exposure > 0
