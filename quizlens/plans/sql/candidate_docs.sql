-- Distinct documents with at least one usable weight row.
WITH split AS (
    SELECT regexp_extract(entry, '^(.*)@([^@]*)$', 1) AS term,
           regexp_extract(entry, '^(.*)@([^@]*)$', 2) AS doc,
           trim(weight) AS w,
           entry
    FROM term_weights
)
SELECT DISTINCT CAST(doc AS BIGINT) AS doc_id
FROM split
WHERE contains(entry, '@') AND term <> ''
  AND regexp_full_match(doc, '[+-]?[0-9]+') AND TRY_CAST(doc AS BIGINT) IS NOT NULL
  AND regexp_full_match(w, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(w AS DOUBLE))
