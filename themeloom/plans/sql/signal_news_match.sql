-- uses: breakout_days, concept_id_lookup, news_ingest
WITH stories AS (
    SELECT DISTINCT concept_id AS story_concept_id, item_json ->> 'title' AS title,
           try_cast(regexp_extract(item_json ->> 'date', '^\d{4}-\d\d?-\d\d?$') AS DATE) AS day
    FROM news_ingest
    WHERE json_type(item_json, 'title') = 'VARCHAR'
)
SELECT concept, signal_date, count(title) AS n_stories, max(day) AS story_date,
       first(title ORDER BY day DESC, title) AS title
FROM breakout_days
JOIN concept_id_lookup USING (concept)
LEFT JOIN stories ON story_concept_id = concept_id AND day BETWEEN signal_date - 2 AND signal_date
GROUP BY concept, signal_date
