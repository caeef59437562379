-- uses: payload_objects
SELECT response_id, item_no, concept_id,
       item ->> 'date' AS obs_date, item ->> 'val1' AS val1, item ->> 'val2' AS val2
FROM payload_objects
WHERE endpoint = 'heat' AND is_current
