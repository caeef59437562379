-- uses: concept_heat_index
SELECT DISTINCT concept, trade_date AS signal_date FROM concept_heat_index WHERE signal = 1
