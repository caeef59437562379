-- uses: current_members, concept_overlap
SELECT concept_a, concept_b, c.concept AS implied_concept, n_shared AS n_pair, count(*) AS n_all,
       n_all / n_pair AS confidence,
       confidence * (SELECT count(DISTINCT symbol) FROM current_members) / c.size AS lift
FROM concept_overlap
JOIN current_members a ON a.concept = concept_a
JOIN current_members b ON b.concept = concept_b AND b.symbol = a.symbol
JOIN current_members c ON c.symbol = a.symbol AND c.concept NOT IN (concept_a, concept_b)
WHERE n_shared >= 3
GROUP BY concept_a, concept_b, c.concept, n_shared, c.size
HAVING n_all >= 3 AND 2 * n_all >= n_pair
