-- uses: concept_return_index
SELECT * FROM concept_return_index WHERE n_members > 10
