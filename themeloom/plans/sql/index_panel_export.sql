-- uses: concept_return_index
SELECT concept, trade_date, weighted_return FROM concept_return_index
