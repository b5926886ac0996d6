"""Reference SQL (DuckDB dialect) for the exam jobs, built on one piece-checking CTE."""

# Answer-log question ids, as in question_ids.sql.
_IDS = r"""
ids AS (
    SELECT regexp_replace(
               regexp_extract(regexp_replace(replace(m, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              '^[^:]*:([^:]*)', 1),
               '}+$', '') AS qid
    FROM (SELECT unnest(regexp_extract_all(line, '"qid":"[^,]*')) AS m FROM answer_log)
), counts AS (
    SELECT qid, CAST(count(*) AS BIGINT) AS mistakes FROM ids WHERE qid <> '' GROUP BY qid
)"""

# Question bank pieces between '{%QUES%}' markers, checked for the id and a second field.
_PIECES = r"""
parts AS (
    SELECT line_no, unnest(string_split(line, '{%QUES%}')) AS record,
           unnest(range(len(string_split(line, '{%QUES%}')))) AS raw_no
    FROM question_bank
), pieces AS (
    SELECT line_no, CAST(row_number() OVER (PARTITION BY line_no ORDER BY raw_no) - 1 AS INTEGER) AS piece_no, record
    FROM parts WHERE regexp_matches(record, '[^\x00-\x20]')
), parsed AS (
    SELECT *, CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END AS ok FROM pieces
), typed AS (
    SELECT *,
           CASE WHEN ok THEN json_type(record, '$.id') END AS id_type,
           CASE WHEN ok THEN TRY_CAST(json_extract_string(record, '$.id') AS BIGINT) END AS id_value,
           CASE WHEN ok THEN json_type(record, '{path}') END AS field_type,
           CASE WHEN ok THEN json_extract_string(record, '{path}') END AS field_value
    FROM parsed
), checked AS (
    SELECT line_no, piece_no, record, CAST(id_value AS INTEGER) AS id, field_value,
           CASE WHEN NOT ok THEN 'malformed'
                WHEN id_type IS NULL THEN 'missing_field'
                WHEN id_type NOT IN ('UBIGINT', 'BIGINT') OR id_value NOT BETWEEN -2147483648 AND 2147483647
                    THEN 'wrong_type'
                WHEN field_type IS NULL THEN 'missing_field'
                WHEN field_type <> 'VARCHAR' THEN 'wrong_type'
           END AS reason
    FROM typed
)"""

_TOPIC_PIECES = _PIECES.replace("{path}", "$.attrs.knowledge_point_name")
_CONTENT_PIECES = _PIECES.replace("{path}", "$.content")

_TOPICS = """, topics AS (
    SELECT id, max(field_value) AS topic FROM checked WHERE reason IS NULL GROUP BY id
)"""

# Record pieces of every bank line.
SPLIT_QUESTION_RECORDS = "WITH" + _TOPIC_PIECES + "\nSELECT line_no, piece_no, record FROM pieces"

# Pieces the topic job skips, with the reason.
REJECT_QUESTIONS = "WITH" + _TOPIC_PIECES + "\nSELECT line_no, piece_no, record, reason FROM checked WHERE reason IS NOT NULL"

# (id, topic) of every accepted piece.
EXTRACT_TOPICS = "WITH" + _TOPIC_PIECES + "\nSELECT id, field_value AS topic FROM checked WHERE reason IS NULL"

# One topic per question, the greatest.
QUESTION_TOPICS = "WITH" + _TOPIC_PIECES + _TOPICS + "\nSELECT id, topic FROM topics"

# (id, content) of every record with an integer id and string content.
QUESTION_CONTENT = "WITH" + _CONTENT_PIECES + "\nSELECT id, field_value AS content FROM checked WHERE reason IS NULL"

# Mistake counts and topics, full outer join on the id as text.
MISTAKE_REPORT = "WITH" + _TOPIC_PIECES + _TOPICS + "," + _IDS + """
SELECT coalesce(counts.qid, CAST(topics.id AS VARCHAR)) AS qid, counts.mistakes, topics.topic
FROM counts FULL OUTER JOIN topics ON counts.qid = CAST(topics.id AS VARCHAR)"""

# Missed questions and their mistakes per topic.
TOPIC_MISTAKE_TOTALS = "WITH" + _TOPIC_PIECES + _TOPICS + "," + _IDS + """
SELECT topic, CAST(count(*) AS BIGINT) AS questions, CAST(sum(mistakes) AS BIGINT) AS mistakes
FROM counts JOIN topics ON counts.qid = CAST(topics.id AS VARCHAR)
GROUP BY topic"""

# Question ids per topic, sorted as text, each followed by '@'.
TOPIC_INDEX = "WITH" + _TOPIC_PIECES + _TOPICS + """
SELECT topic, qids, array_to_string(qids, '@') || '@' AS joined
FROM (SELECT topic, list_sort(list(CAST(id AS VARCHAR))) AS qids FROM topics GROUP BY topic)"""

_PAIRS = """, pairs AS (
    SELECT qid AS key, CAST(mistakes AS VARCHAR) AS value FROM counts
    UNION ALL
    SELECT CAST(id AS VARCHAR), topic FROM topics
)"""

# Counts and topics as one set of text pairs.
UNION_PAIRS = "WITH" + _TOPIC_PIECES + _TOPICS + "," + _IDS + _PAIRS + "\nSELECT key, value FROM pairs"

# Pairs co-grouped by key: sorted values, each followed by ':'.
ASSOCIATE = "WITH" + _TOPIC_PIECES + _TOPICS + "," + _IDS + _PAIRS + """
SELECT key, values, array_to_string(values, ':') || ':' AS joined
FROM (SELECT key, list_sort(list(value)) AS values FROM pairs GROUP BY key)"""

# Answer sheets and question ids per UTC day of submission.
DAILY_MISTAKES = r"""
SELECT CAST(answered_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS sheets,
       CAST(sum(len(list_filter(list_transform(regexp_extract_all(line, '"qid":"[^,]*'),
            lambda m: regexp_replace(regexp_extract(regexp_replace(replace(m, '"', ''),
                                     '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[^:]*:([^:]*)', 1), '}+$', '')),
            lambda q: q <> ''))) AS BIGINT) AS mistakes
FROM answer_log GROUP BY day"""

# The 20 most missed questions, ties by id as text.
TOP_MISSED_QUESTIONS = "WITH" + _TOPIC_PIECES + _TOPICS + "," + _IDS + """
SELECT CAST(row_number() OVER (ORDER BY mistakes DESC, qid) AS INTEGER) AS rank, qid, mistakes, topic
FROM (SELECT counts.qid, counts.mistakes, topics.topic
      FROM counts LEFT JOIN topics ON counts.qid = CAST(topics.id AS VARCHAR))
ORDER BY mistakes DESC, qid LIMIT 20"""

# Typed question columns of every piece that is one JSON object; a field of
# another JSON type than its column is null.
PARSE_QUESTIONS = "WITH" + _TOPIC_PIECES + r"""
, objects AS (SELECT line_no, piece_no, record FROM parsed WHERE ok)
SELECT line_no, piece_no,
       CASE WHEN json_type(record, '$.id') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(json_extract_string(record, '$.id') AS INTEGER) IS NOT NULL
            THEN CAST(json_extract_string(record, '$.id') AS INTEGER) END AS id,
       CASE WHEN json_type(record, '$.content') = 'VARCHAR' THEN json_extract_string(record, '$.content') END AS content,
       CASE WHEN json_type(record, '$.choices') = 'ARRAY'
                 AND list_bool_and(list_transform(json_extract(record, '$.choices[*]'),
                                                  lambda x: json_type(x) IN ('VARCHAR', 'NULL')))
            THEN CAST(json_extract_string(record, '$.choices[*]') AS VARCHAR[]) END AS choices,
       CASE WHEN json_type(record, '$.answer') = 'VARCHAR' THEN json_extract_string(record, '$.answer') END AS answer,
       CASE WHEN json_type(record, '$.answerNum') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(record, '$.answerNum') AS INTEGER) END AS answerNum,
       CASE WHEN json_type(record, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(record, '$.score') AS DOUBLE) END AS score,
       CASE WHEN json_type(record, '$.tombstone') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(record, '$.tombstone') AS INTEGER) END AS tombstone,
       CASE WHEN json_type(record, '$.updateTime') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(record, '$.updateTime') AS BIGINT) END AS updateTime,
       CASE WHEN json_type(record, '$.attrs.knowledge_point_name') = 'VARCHAR'
            THEN json_extract_string(record, '$.attrs.knowledge_point_name') END AS topic
FROM objects"""

# Records the content job sets aside, with the reason.
REJECTED_CONTENT_RECORDS = "WITH" + _CONTENT_PIECES + """
SELECT line_no, piece_no, record, reason FROM checked WHERE reason IS NOT NULL"""
