-- Term-keyed centroid pieces split at their last ':'; weights of a repeated term summed.
WITH pieces AS (
    SELECT cluster_id, unnest(string_split(vector, '/')) AS piece FROM term_centroids
), split AS (
    SELECT cluster_id, regexp_extract(piece, '^(.*):([^:]*)$', 1) AS term,
           regexp_extract(piece, '^(.*):([^:]*)$', 2) AS w
    FROM pieces WHERE piece <> '' AND contains(piece, ':')
)
SELECT cluster_id, term, sum(CAST(w AS DOUBLE)) AS weight
FROM split
WHERE regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(CAST(w AS DOUBLE))
GROUP BY cluster_id, term
