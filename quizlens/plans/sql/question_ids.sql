-- Every question id occurrence in the answer log: each '"qid":"...' match up to
-- the next comma, quotes removed, control characters trimmed, the text between
-- the first and the next ':', trailing '}' removed; empty ids dropped.
WITH matches AS (
    SELECT log_id, unnest(regexp_extract_all(line, '"qid":"[^,]*')) AS m
    FROM answer_log
), ids AS (
    SELECT log_id,
           regexp_replace(
               regexp_extract(regexp_replace(replace(m, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              '^[^:]*:([^:]*)', 1),
               '}+$', '') AS qid
    FROM matches
)
SELECT log_id, qid FROM ids WHERE qid <> ''
