-- uses: payload_objects
SELECT response_id, item_no, item ->> 'id' AS concept_id, item ->> 'name' AS concept
FROM payload_objects
WHERE endpoint = 'catalog' AND is_current AND (item ->> 'id') != '' AND (item ->> 'name') != ''
  AND json_type(item, 'id') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
  AND json_type(item, 'name') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
