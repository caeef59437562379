-- uses: typed_heat
SELECT * EXCLUDE (response_id, item_no) FROM typed_heat WHERE seq IS NOT NULL
