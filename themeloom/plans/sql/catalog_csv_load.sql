WITH fields AS (
    SELECT regexp_extract(line_text, '^(?:"((?:[^"]|"")+)"|([^",]+)),("\d+"|\d+)$', ['quoted', 'bare', 'id']) AS f
    FROM catalog_lines
), entries AS (
    SELECT replace(f.quoted, '""', '"') || f.bare AS concept, trim(f.id, '"') AS concept_id, count(*) AS n_lines
    FROM fields
    WHERE f.id != ''
    GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY concept) > 1 AS is_ambiguous,
       EXISTS (FROM concept_catalog c WHERE c.concept = e.concept AND c.concept_id = e.concept_id) AS in_catalog
FROM entries e
