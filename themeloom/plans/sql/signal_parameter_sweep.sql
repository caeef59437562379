-- uses: concept_heat_index
WITH settings AS (
    SELECT *, unnest([1.5, 2.0, 2.5]::DOUBLE[]) AS band_width
    FROM (SELECT *, unnest([20, 40, 60]) AS window_rows FROM concept_heat_index)
), banded AS (
    SELECT *, CASE WHEN count(hot_index) OVER recent < window_rows THEN NULL
                   WHEN min(hot_index) OVER recent = max(hot_index) OVER recent THEN hot_index
                   ELSE avg(hot_index) OVER recent + band_width * stddev_samp(hot_index) OVER recent END AS band
    FROM settings
    WINDOW recent AS (PARTITION BY concept, window_rows, band_width ORDER BY trade_date, seq
                      ROWS window_rows - 1 PRECEDING)
), flagged AS (
    SELECT *, lag(hot_index < band) OVER series AND hot_index > band AS breaks_out
    FROM banded
    WINDOW series AS (PARTITION BY concept, window_rows, band_width ORDER BY trade_date, seq)
)
SELECT concept, window_rows, band_width, count(band) AS n_banded, count(*) FILTER (breaks_out) AS n_signals,
       max(trade_date) FILTER (breaks_out) AS last_signal
FROM flagged
GROUP BY concept, window_rows, band_width
