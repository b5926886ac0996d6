-- Distinct tokens numbered from 0 in byte order.
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_id
FROM (SELECT DISTINCT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS term FROM text_lines)
