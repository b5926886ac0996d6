-- Starting centres: a TAB counts as a space, field 1 is the id, the rest the coordinates; repeated lines are one centre.
WITH fields AS (SELECT string_split(replace(line, chr(9), ' '), ' ') AS f FROM point_centroids)
SELECT DISTINCT CAST(f[1] AS INTEGER) AS cluster_id, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS center
FROM fields
