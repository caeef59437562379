-- uses: current_members, concept_overlap
WITH RECURSIVE links AS (
    SELECT unnest([concept_a, concept_b]) AS relative, unnest([concept_b, concept_a]) AS next_relative
    FROM concept_overlap
    WHERE jaccard >= 0.25
), relatives AS (
    SELECT concept, concept AS relative FROM current_members
    UNION
    SELECT concept, next_relative FROM relatives JOIN links USING (relative)
), families AS (
    SELECT concept, min(relative) AS family FROM relatives GROUP BY concept
)
SELECT concept, family, n_concepts, n_stocks
FROM families
JOIN (SELECT family, count(DISTINCT concept) AS n_concepts, count(DISTINCT symbol) AS n_stocks
      FROM families JOIN current_members USING (concept) GROUP BY family) USING (family)
