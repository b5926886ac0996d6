"""Reference SQL (DuckDB dialect) for one cosine k-means pass from the seeds (k = 20, seed 42)."""

# Document vectors, the 20 seeds and their numbering, shared by the statements below.
_VECTORS = r"""
split AS (
    SELECT regexp_extract(entry, '^(.*)@([^@]*)$', 1) AS term,
           regexp_extract(entry, '^(.*)@([^@]*)$', 2) AS doc,
           trim(weight) AS w,
           entry
    FROM term_weights
), parsed AS (
    SELECT CAST(doc AS BIGINT) AS doc_id, term, CAST(w AS DOUBLE) AS weight
    FROM split
    WHERE contains(entry, '@') AND term <> ''
      AND regexp_full_match(doc, '[+-]?[0-9]+') AND TRY_CAST(doc AS BIGINT) IS NOT NULL
      AND regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(CAST(w AS DOUBLE))
), vectors AS (
    SELECT doc_id, term_id, sum(weight) AS weight FROM parsed JOIN dictionary USING (term) GROUP BY doc_id, term_id
), norms AS (
    SELECT doc_id, sqrt(sum(weight * weight)) AS norm FROM vectors GROUP BY doc_id
), sampled AS (
    SELECT doc_id FROM (SELECT DISTINCT doc_id FROM parsed)
    ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id LIMIT 20
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY doc_id) - 1 AS INTEGER) AS cluster_id, doc_id
    FROM sampled WHERE doc_id IN (SELECT doc_id FROM vectors)
), seeds AS (
    SELECT cluster_id, term_id, weight FROM vectors JOIN numbered USING (doc_id)
), seed_norms AS (
    SELECT cluster_id, sqrt(sum(weight * weight)) AS cnorm FROM seeds GROUP BY cluster_id
), sims AS (
    SELECT v.doc_id, s.cluster_id, sum(v.weight * s.weight) / (n.norm * c.cnorm) AS sim
    FROM vectors v JOIN seeds s USING (term_id) JOIN norms n USING (doc_id) JOIN seed_norms c USING (cluster_id)
    WHERE n.norm > 0 AND c.cnorm > 0
    GROUP BY v.doc_id, s.cluster_id, n.norm, c.cnorm
), best AS (
    SELECT doc_id, arg_max(cluster_id, (sim, -cluster_id)) AS cluster_id FROM sims WHERE sim > 0 GROUP BY doc_id
), labels AS (
    SELECT norms.doc_id, CAST(coalesce(best.cluster_id, 0) AS INTEGER) AS cluster_id
    FROM norms LEFT JOIN best USING (doc_id)
), sizes AS (
    SELECT cluster_id, count(*) AS members FROM labels GROUP BY cluster_id
), updated AS (
    SELECT cluster_id, term_id,
           CAST(round_even(CAST(CAST(total / members AS VARCHAR) AS DECIMAL(38, 20)), 8) AS DOUBLE) AS weight
    FROM (SELECT l.cluster_id, v.term_id, sum(v.weight) AS total
          FROM vectors v JOIN labels l USING (doc_id) GROUP BY l.cluster_id, v.term_id)
    JOIN sizes USING (cluster_id)
    WHERE total / members > 1e-5
)"""

# Every document's most similar seed centroid.
ASSIGN_COSINE = "WITH" + _VECTORS + "\nSELECT doc_id, cluster_id FROM labels"

# Centroids after one pass: pruned means rounded to 8 decimals.
UPDATE_SPARSE_CENTROIDS = "WITH" + _VECTORS + "\nSELECT cluster_id, term_id, weight FROM updated"

# Entries that differ between the seeds and the first pass's centroids.
CHANGED_CENTROIDS = "WITH" + _VECTORS + """
SELECT 'old' AS side, * FROM (SELECT cluster_id, term_id, weight FROM seeds
                              EXCEPT ALL SELECT cluster_id, term_id, weight FROM updated)
UNION ALL
SELECT 'new' AS side, * FROM (SELECT cluster_id, term_id, weight FROM updated
                              EXCEPT ALL SELECT cluster_id, term_id, weight FROM seeds)"""
