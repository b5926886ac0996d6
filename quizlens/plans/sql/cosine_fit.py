"""Reference SQL (DuckDB dialect) for the whole cosine k-means fit, six passes unrolled.

A pass that repeats the previous pass's centroids makes every later pass repeat
them too, so the centroids after six passes are the final ones, and the number
of passes run is the first p >= 2 whose centroids equal those of pass p - 1.
"""

from quizlens.plans.sql.cosine import _VECTORS

MAX_PASSES = 6

# One pass: label every document against centroids c{prev}, then rounded means c{cur}.
_PASS = """, cn{prev} AS (
    SELECT cluster_id, sqrt(sum(weight * weight)) AS cnorm FROM c{prev} GROUP BY cluster_id
), sims{cur} AS (
    SELECT v.doc_id, c.cluster_id, sum(v.weight * c.weight) / (n.norm * k.cnorm) AS sim
    FROM vectors v JOIN c{prev} c USING (term_id) JOIN norms n USING (doc_id) JOIN cn{prev} k USING (cluster_id)
    WHERE n.norm > 0 AND k.cnorm > 0
    GROUP BY v.doc_id, c.cluster_id, n.norm, k.cnorm
), labels{cur} AS (
    SELECT norms.doc_id, CAST(coalesce(b.cluster_id, 0) AS INTEGER) AS cluster_id
    FROM norms LEFT JOIN (SELECT doc_id, arg_max(cluster_id, (sim, -cluster_id)) AS cluster_id
                          FROM sims{cur} WHERE sim > 0 GROUP BY doc_id) b USING (doc_id)
), c{cur} AS (
    SELECT cluster_id, term_id,
           CAST(round_even(CAST(CAST(total / members AS VARCHAR) AS DECIMAL(38, 20)), 8) AS DOUBLE) AS weight
    FROM (SELECT l.cluster_id, v.term_id, sum(v.weight) AS total
          FROM vectors v JOIN labels{cur} l USING (doc_id) GROUP BY l.cluster_id, v.term_id)
    JOIN (SELECT cluster_id, count(*) AS members FROM labels{cur} GROUP BY cluster_id) USING (cluster_id)
    WHERE total / members > 1e-5
)"""


def _same(a: int, b: int) -> str:
    return (f"(SELECT count(*) FROM (SELECT * FROM c{a} EXCEPT ALL SELECT * FROM c{b})) = 0 AND "
            f"(SELECT count(*) FROM (SELECT * FROM c{b} EXCEPT ALL SELECT * FROM c{a})) = 0")


def _fit_ctes(vectors: str = _VECTORS) -> str:
    """The unrolled passes over CTEs `vectors`, `norms` and `seeds` defined by `vectors`."""
    ctes = "WITH" + vectors + ", c0 AS (SELECT cluster_id, term_id, weight FROM seeds)"
    for p in range(1, MAX_PASSES + 2):
        ctes += _PASS.format(prev=p - 1, cur=p)
    stops = " ".join(f"WHEN {_same(p, p - 1)} THEN {p}" for p in range(2, MAX_PASSES))
    ctes += f", fit AS (SELECT CASE {stops} ELSE {MAX_PASSES} END AS passes)"
    return ctes


# Final centroids with the number of passes run.
FIT_COSINE_KMEANS = _fit_ctes() + f"""
SELECT cluster_id, term_id, weight, CAST(passes AS INTEGER) AS passes FROM c{MAX_PASSES}, fit"""

# Every document's label against the final centroids.
CLUSTER_DOCUMENTS = _fit_ctes() + f"\nSELECT doc_id, cluster_id FROM labels{MAX_PASSES + 1}"

# Every stored iteration: the seeds, then each pass that ran.
SAVE_CENTROID_HISTORY = _fit_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT {p} AS iteration, cluster_id, term_id, weight FROM c{p}, fit WHERE {p} <= passes"
    for p in range(MAX_PASSES + 1)
)

# Vectors of cluster_texts: TF-IDF weights of the raw text keyed by a byte-ordered dictionary.
_TEXT_VECTORS = r"""
tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS term FROM text_lines
), counts AS (
    SELECT doc_id, term, count(*) AS c FROM tokens GROUP BY doc_id, term
), lengths AS (
    SELECT doc_id, sum(c) AS len FROM counts GROUP BY doc_id
), df AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term
), n AS (
    SELECT count(*) AS n FROM lengths
), dictionary_ids AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id FROM df
), vectors AS (
    SELECT counts.doc_id, term_id, (c / len) * ln(n / df) AS weight
    FROM counts JOIN lengths USING (doc_id) JOIN df USING (term) JOIN dictionary_ids USING (term), n
), norms AS (
    SELECT doc_id, sqrt(sum(weight * weight)) AS norm FROM vectors GROUP BY doc_id
), numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY doc_id) - 1 AS INTEGER) AS cluster_id, doc_id
    FROM (SELECT doc_id FROM lengths ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)), doc_id LIMIT 20)
), seeds AS (
    SELECT cluster_id, term_id, weight FROM vectors JOIN numbered USING (doc_id)
)"""

# Cosine cluster labels per document, from raw text lines.
CLUSTER_TEXTS = _fit_ctes(_TEXT_VECTORS) + f"\nSELECT doc_id, cluster_id FROM labels{MAX_PASSES + 1}"
