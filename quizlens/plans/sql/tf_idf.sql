-- TF-IDF: count / document tokens * ln(documents / documents holding the term).
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS term FROM text_lines
), counts AS (
    SELECT doc_id, term, count(*) AS c FROM tokens GROUP BY doc_id, term
), lengths AS (
    SELECT doc_id, sum(c) AS len FROM counts GROUP BY doc_id
), df AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term
), n AS (
    SELECT count(*) AS n FROM lengths
)
SELECT counts.doc_id, counts.term, (c / len) * ln(n / df) AS weight
FROM counts JOIN lengths USING (doc_id) JOIN df USING (term), n
