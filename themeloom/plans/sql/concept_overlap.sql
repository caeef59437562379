-- uses: current_members
SELECT a.concept AS concept_a, b.concept AS concept_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard, n_shared / least(a.size, b.size) AS containment
FROM current_members a JOIN current_members b ON a.symbol = b.symbol AND a.concept < b.concept
GROUP BY a.concept, b.concept, a.size, b.size
