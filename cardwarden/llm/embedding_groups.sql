-- Each vector's links at a cosine of 0.9 and the smallest id that they lead to, by comparing all pairs.
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one
    JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.embedding, other.embedding) >= 0.9
),
reached (vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.target FROM reached JOIN links ON links.partner = reached.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(target) AS component_id,
    vec_id = min(target) AS kept
FROM reached
GROUP BY vec_id
