-- Clean point lines: exactly 8 finite decimal numbers separated by single spaces.
WITH fields AS (SELECT point_id, line, string_split(line, ' ') AS f FROM point_lines)
SELECT point_id, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
FROM fields
WHERE line <> '' AND len(f) = 8
  AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
  AND list_bool_and(list_transform(f, lambda x: isfinite(CAST(x AS DOUBLE))))
