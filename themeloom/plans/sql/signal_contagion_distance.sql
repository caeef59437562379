-- uses: current_members, breakout_days
WITH RECURSIVE core AS (
    SELECT concept, symbol FROM current_members WHERE similarity >= 0.7
), reached(concept, n_steps, nearest_source) USING KEY (concept) AS (
    SELECT DISTINCT concept, 0, concept
    FROM core JOIN breakout_days USING (concept)
    WHERE signal_date >= DATE '2023-12-25'
    UNION ALL
    SELECT b.concept, min(n_steps) + 1, min(nearest_source)
    FROM reached JOIN core a USING (concept) JOIN core b USING (symbol)
    WHERE b.concept NOT IN (SELECT concept FROM recurring.reached)
    GROUP BY b.concept
)
SELECT * FROM (SELECT DISTINCT concept FROM core) LEFT JOIN reached USING (concept)
