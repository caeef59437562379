-- uses: concept_heat_index
SELECT concept, (row_number() OVER (PARTITION BY concept ORDER BY trade_date, seq))::INT AS point_no,
       trade_date, concept_index, hot_index, if(signal = 1, concept_index, NULL) AS marker
FROM concept_heat_index
