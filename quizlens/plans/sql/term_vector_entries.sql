-- Question vector lines: id before the first TAB, then every '"term":w' entry, repeats summed.
WITH lines AS (
    SELECT line_id, split_part(line, chr(9), 1) AS head, substr(line, strpos(line, chr(9)) + 1) AS rest
    FROM term_vectors WHERE contains(line, chr(9))
), accepted AS (
    SELECT line_id, CAST(head AS INTEGER) AS id, rest FROM lines
    WHERE regexp_full_match(head, '[+-]?[0-9]+') AND TRY_CAST(head AS INTEGER) IS NOT NULL
), entries AS (
    SELECT line_id, id,
           unnest(regexp_extract_all(rest, '"([^"]*)":"?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"?', 1)) AS term,
           unnest(regexp_extract_all(rest, '"([^"]*)":"?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"?', 2)) AS w
    FROM accepted
)
SELECT line_id, id, term, sum(CAST(w AS DOUBLE)) AS weight FROM entries
WHERE isfinite(CAST(w AS DOUBLE))
GROUP BY line_id, id, term
