-- uses: news_ingest
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_items, count(DISTINCT concept_id) AS n_concepts,
       count(*) / (SELECT count(*) FROM news_ingest) AS item_share
FROM (SELECT concept_id, unnest(json_keys(item_json)) AS field_name, unnest(json_type(item_json, '$.*')) AS type
      FROM news_ingest)
GROUP BY 1, 2
