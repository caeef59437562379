-- uses: breakout_days, nonzero_exposures
SELECT signal_date, symbol, count(*) AS n_concepts, sum(exposure) AS total_exposure,
       first(concept ORDER BY round(exposure, 9) DESC, concept) AS top_concept
FROM breakout_days JOIN nonzero_exposures USING (concept)
WHERE exposure > 0 AND signal_date BETWEEN valid_from AND valid_through
GROUP BY signal_date, symbol
