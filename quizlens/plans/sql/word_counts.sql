-- Occurrences of every token (runs of characters other than space, TAB, LF, CR, FF).
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
