-- uses: payload_objects
SELECT response_id, item_no, concept_id,
       len(list_distinct(json_keys(item)))::INT AS n_fields, item::TEXT AS item_json
FROM payload_objects
WHERE endpoint = 'news' AND is_current
