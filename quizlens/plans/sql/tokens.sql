-- One row per token with its 0-based position in its line.
SELECT line_id, doc_id, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS word
FROM (SELECT line_id, doc_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines)
CROSS JOIN LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
