-- uses: accepted_heat
SELECT concept_id, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS n_values,
       first(hot_index ORDER BY trade_date, seq) AS open_heat,
       max(hot_index) AS high_heat, min(hot_index) AS low_heat,
       last(hot_index ORDER BY trade_date, seq) AS close_heat, avg(hot_index) AS mean_heat
FROM accepted_heat
WHERE hot_index IS NOT NULL
GROUP BY 1, 2
