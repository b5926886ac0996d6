-- Usable stored weights with their terms replaced by dictionary indexes.
WITH split AS (
    SELECT regexp_extract(entry, '^(.*)@([^@]*)$', 1) AS term,
           regexp_extract(entry, '^(.*)@([^@]*)$', 2) AS doc,
           trim(weight) AS w,
           entry
    FROM term_weights
), parsed AS (
    SELECT CAST(doc AS BIGINT) AS doc_id, term, CAST(w AS DOUBLE) AS weight
    FROM split
    WHERE contains(entry, '@') AND term <> ''
      AND regexp_full_match(doc, '[+-]?[0-9]+') AND TRY_CAST(doc AS BIGINT) IS NOT NULL
      AND regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(CAST(w AS DOUBLE))
)
SELECT doc_id, term_id, weight FROM parsed JOIN dictionary USING (term)
