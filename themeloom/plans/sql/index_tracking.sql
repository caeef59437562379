-- uses: index_growth, trading_days, accepted_heat, concept_id_lookup
WITH levels AS (
    SELECT concept, day_no, arg_max_null(concept_index, seq) AS level
    FROM accepted_heat JOIN concept_id_lookup USING (concept_id) JOIN trading_days USING (trade_date)
    GROUP BY concept, day_no
    HAVING level > 0
), gaps AS (
    SELECT concept, weighted_return - 100 * (level / previous - 1) AS gap
    FROM index_growth
    JOIN levels USING (concept, day_no)
    JOIN (SELECT concept, day_no + 1 AS day_no, level AS previous FROM levels) USING (concept, day_no)
    WHERE n_members > 0
)
SELECT concept, count(*) AS n_days, avg(gap) AS mean_gap, max(abs(gap)) AS worst_gap,
       stddev_samp(gap) AS tracking_error
FROM gaps
GROUP BY concept
