"""Reference SQL (DuckDB dialect) for reads, rejects and vector maps."""

from importlib import resources

from quizlens.plans.sql import cosine_fit
from quizlens.plans.sql.cosine import _VECTORS
from quizlens.plans.sql.exam import _IDS, _TOPICS, _TOPIC_PIECES, ASSOCIATE, MISTAKE_REPORT, QUESTION_TOPICS


def _file(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")

# Every answer-log line unchanged.
READ_LINES = "SELECT line AS value FROM answer_log"

# The stored weight rows as raw text.
READ_WEIGHT_TABLE = "SELECT entry AS key, weight AS value FROM term_weights"

# The dictionary unchanged.
READ_DICTIONARY = "SELECT term, term_id FROM dictionary"

# Mistake counts ordered by question id as text.
SORT_BY_KEY = "WITH" + _IDS + "\nSELECT qid, mistakes FROM counts ORDER BY qid"

# Stored weight rows that cannot be used, with the reason.
REJECTED_TERM_WEIGHTS = r"""
WITH split AS (
    SELECT entry, weight AS raw_weight,
           regexp_extract(entry, '^(.*)@([^@]*)$', 1) AS term,
           regexp_extract(entry, '^(.*)@([^@]*)$', 2) AS doc,
           trim(weight) AS w
    FROM term_weights
), judged AS (
    SELECT entry, raw_weight,
           CASE WHEN NOT contains(entry, '@') THEN 'no_doc_id'
                WHEN term = '' THEN 'empty_term'
                WHEN NOT regexp_full_match(doc, '[+-]?[0-9]+') OR TRY_CAST(doc AS BIGINT) IS NULL THEN 'bad_doc_id'
                WHEN NOT regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR NOT isfinite(CAST(w AS DOUBLE)) THEN 'bad_weight'
           END AS reason
    FROM split
)
SELECT entry, raw_weight, reason FROM judged WHERE reason IS NOT NULL"""

# Point lines that are not clean points, with the reason.
REJECTED_POINTS = r"""
WITH fields AS (SELECT point_id, line, string_split(line, ' ') AS f FROM point_lines),
judged AS (
    SELECT point_id, line,
           CASE WHEN line = '' THEN 'empty'
                WHEN len(f) <> 8 THEN 'wrong_length'
                WHEN NOT list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
                    THEN 'unreadable'
                WHEN NOT list_bool_and(list_transform(f, lambda x: isfinite(CAST(x AS DOUBLE)))) THEN 'non_finite'
           END AS reason
    FROM fields
)
SELECT point_id, line, reason FROM judged WHERE reason IS NOT NULL"""

# The topic index in long form.
TOPIC_MEMBERS = "WITH" + _TOPIC_PIECES + _TOPICS + "\nSELECT topic, CAST(id AS VARCHAR) AS qid FROM topics"

# Documents per fitted cosine cluster.
CLUSTER_SIZES = cosine_fit._fit_ctes() + f"""
SELECT cluster_id, CAST(count(*) AS BIGINT) AS documents FROM labels{cosine_fit.MAX_PASSES + 1} GROUP BY cluster_id"""

# Each document's summed encoded weights as a map.
DOC_VECTORS = "WITH" + _VECTORS + """
SELECT doc_id, map_from_entries(list(struct_pack(k := term_id, v := weight) ORDER BY term_id)) AS vector
FROM vectors GROUP BY doc_id"""

# The sampled documents' vectors, numbered by doc_id.
SEED_CENTROIDS = "WITH" + _VECTORS + """
SELECT cluster_id, doc_id, map_from_entries(list(struct_pack(k := term_id, v := weight) ORDER BY term_id)) AS vector
FROM vectors JOIN numbered USING (doc_id) GROUP BY cluster_id, doc_id"""

# Messages per UTC day of sending and trimmed, upper-cased destination country.
MAIL_DAILY_VOLUME = """
SELECT CAST(sent_at AS DATE) AS day, upper(trim(country, ' ')) AS country, CAST(count(*) AS BIGINT) AS messages
FROM mail_queue GROUP BY ALL"""

# Movement of the starting centres in the first pass, and whether it is below 0.01.
CENTROID_SHIFT = "WITH first AS (\n" + _file("first_pass_centres.sql") + r"""
), start_fields AS (SELECT string_split(replace(line, chr(9), ' '), ' ') AS f FROM point_centroids),
start AS (
    SELECT CAST(f[1] AS INTEGER) AS cluster_id, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS center
    FROM start_fields
), total AS (
    SELECT coalesce(sum(list_sum(list_transform(list_zip(a.center, b.center),
                                                lambda p: (p[2] - p[1]) * (p[2] - p[1])))), 0.0) AS shift
    FROM start a JOIN first b USING (cluster_id)
)
SELECT shift, shift < 0.01 AS converged FROM total"""

# The mail records as published, received or listened to: every message once.
MAIL_MESSAGES = "SELECT mailID, country, weight FROM mail_queue"

# Every distinct mail id.
MAIL_IDS = "SELECT DISTINCT mailID FROM mail_queue"

# Streamed counts end equal to the batch counts.
STREAM_MISTAKE_COUNTS = _file("mistake_counts.sql")

# The streamed report holds the report rows of ids found in the log.
STREAM_MISTAKE_REPORT = "SELECT * FROM (" + MISTAKE_REPORT + ") WHERE mistakes IS NOT NULL"

# Streamed topics end equal to the batch topics.
STREAM_QUESTION_TOPICS = QUESTION_TOPICS

# Streamed word counts end equal to the batch counts.
STREAM_WORD_COUNT = _file("word_counts.sql")

# Mistake counts written as 'qid TAB n' lines.
WRITE_PAIRS = "WITH" + _IDS + "\nSELECT qid || chr(9) || CAST(mistakes AS VARCHAR) AS value FROM counts"

# Each accepted question vector line's most similar term-keyed centroid.
ASSIGN_TERM_VECTORS = r"""
WITH lines AS (
    SELECT line_id, split_part(line, chr(9), 1) AS head, substr(line, strpos(line, chr(9)) + 1) AS rest
    FROM term_vectors WHERE contains(line, chr(9))
), accepted AS (
    SELECT line_id, CAST(head AS INTEGER) AS id, rest FROM lines
    WHERE regexp_full_match(head, '[+-]?[0-9]+') AND TRY_CAST(head AS INTEGER) IS NOT NULL
), raw_entries AS (
    SELECT line_id,
           unnest(regexp_extract_all(rest, '"([^"]*)":"?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"?', 1)) AS term,
           unnest(regexp_extract_all(rest, '"([^"]*)":"?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"?', 2)) AS w
    FROM accepted
), entries AS (
    SELECT line_id, term, sum(CAST(w AS DOUBLE)) AS weight FROM raw_entries
    WHERE isfinite(CAST(w AS DOUBLE)) GROUP BY line_id, term
), pieces AS (
    SELECT cluster_id, unnest(string_split(vector, '/')) AS piece FROM term_centroids
), piece_split AS (
    SELECT cluster_id, regexp_extract(piece, '^(.*):([^:]*)$', 1) AS term, regexp_extract(piece, '^(.*):([^:]*)$', 2) AS w
    FROM pieces WHERE piece <> '' AND contains(piece, ':')
), centroids AS (
    SELECT cluster_id, term, sum(CAST(w AS DOUBLE)) AS weight FROM piece_split
    WHERE regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(CAST(w AS DOUBLE))
    GROUP BY cluster_id, term
), norms AS (
    SELECT line_id, sqrt(sum(weight * weight)) AS norm FROM entries GROUP BY line_id
), cnorms AS (
    SELECT cluster_id, sqrt(sum(weight * weight)) AS cnorm FROM centroids GROUP BY cluster_id
), sims AS (
    SELECT e.line_id, c.cluster_id, sum(e.weight * c.weight) / (n.norm * k.cnorm) AS sim
    FROM entries e JOIN centroids c USING (term) JOIN norms n USING (line_id) JOIN cnorms k USING (cluster_id)
    WHERE n.norm > 0 AND k.cnorm > 0
    GROUP BY e.line_id, c.cluster_id, n.norm, k.cnorm
), best AS (
    SELECT line_id, arg_max(cluster_id, (sim, -cluster_id)) AS cluster_id FROM sims WHERE sim > 0 GROUP BY line_id
)
SELECT accepted.line_id, accepted.id, CAST(coalesce(best.cluster_id, 0) AS INTEGER) AS cluster_id
FROM accepted LEFT JOIN best USING (line_id)"""

# Each question's joined mistake-and-topic string as one cell of the table types.
UPSERT_MISTAKE_CELLS = "SELECT key AS row_key, 'mistakes' AS family, 'count' AS qualifier, joined AS value FROM (" + \
    ASSOCIATE + ")"

# Per document, the share of weight rows and of absolute weight on unknown terms.
UNKNOWN_TERM_SHARE = "WITH" + _VECTORS.split(", vectors AS")[0] + """
, flagged AS (
    SELECT doc_id, term NOT IN (SELECT term FROM dictionary) AS unknown, abs(weight) AS mass FROM parsed
), per_doc AS (
    SELECT doc_id, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CAST(unknown AS BIGINT)) AS BIGINT) AS unknown_rows,
           sum(mass) AS mass, sum(CASE WHEN unknown THEN mass ELSE 0.0 END) AS unknown_mass
    FROM flagged GROUP BY doc_id
)
SELECT doc_id, rows, unknown_rows, unknown_rows / rows AS row_share, mass, unknown_mass,
       CASE WHEN mass <> 0 THEN unknown_mass / mass END AS mass_share
FROM per_doc"""
