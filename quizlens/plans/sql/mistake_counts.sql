-- Occurrences of every question id over all answer-log lines.
WITH matches AS (
    SELECT unnest(regexp_extract_all(line, '"qid":"[^,]*')) AS m FROM answer_log
), ids AS (
    SELECT regexp_replace(
               regexp_extract(regexp_replace(replace(m, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              '^[^:]*:([^:]*)', 1),
               '}+$', '') AS qid
    FROM matches
)
SELECT qid, CAST(count(*) AS BIGINT) AS mistakes FROM ids WHERE qid <> '' GROUP BY qid
