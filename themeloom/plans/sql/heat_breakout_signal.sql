-- uses: heat_rolling_band
SELECT seq, concept_id, trade_date, hot_index,
       if(lag(hot_index < upper_band) OVER series AND hot_index > upper_band, 1, 0) AS signal
FROM heat_rolling_band
WINDOW series AS (PARTITION BY concept_id ORDER BY trade_date, seq)
