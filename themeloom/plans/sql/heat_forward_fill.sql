-- uses: accepted_heat
SELECT * REPLACE (last_value(concept_index IGNORE NULLS) OVER series AS concept_index)
FROM accepted_heat
WINDOW series AS (PARTITION BY concept_id ORDER BY trade_date, seq)
