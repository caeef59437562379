-- uses: accepted_heat
SELECT seq, concept_id, trade_date, hot_index,
       CASE WHEN n = 20 THEN if(low = high, low, mean) END AS band_mean,
       CASE WHEN n = 20 THEN if(low = high, 0, std) END AS band_std,
       band_mean + 2 * band_std AS upper_band
FROM (SELECT *, count(hot_index) OVER recent AS n, avg(hot_index) OVER recent AS mean,
             stddev_samp(hot_index) OVER recent AS std,
             min(hot_index) OVER recent AS low, max(hot_index) OVER recent AS high
      FROM accepted_heat
      WINDOW recent AS (PARTITION BY concept_id ORDER BY trade_date, seq ROWS 19 PRECEDING))
