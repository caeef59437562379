-- uses: payload_objects
SELECT response_id, item_no, concept_id, batch_id, is_current,
       item ->> 'code' AS code, item ->> 'name' AS stock_name,
       item ->> 'conceptSimilarity' AS concept_similarity, item ->> 'isvalid' AS isvalid,
       item ->> 'addDate' AS add_date, item ->> 'delDate' AS del_date
FROM payload_objects
WHERE endpoint = 'constituents'
