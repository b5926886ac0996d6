-- Centres after one pass: members' coordinate means; a centre without members keeps its place.
WITH fields AS (SELECT point_id, line, string_split(line, ' ') AS f FROM point_lines),
points AS (
    SELECT point_id, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
    FROM fields
    WHERE line <> '' AND len(f) = 8
      AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
      AND list_bool_and(list_transform(f, lambda x: isfinite(CAST(x AS DOUBLE))))
), centre_fields AS (SELECT string_split(replace(line, chr(9), ' '), ' ') AS f FROM point_centroids),
centres AS (
    SELECT DISTINCT CAST(f[1] AS INTEGER) AS cluster_id, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS center
    FROM centre_fields
), distances AS (
    SELECT point_id, features, cluster_id,
           list_sum(list_transform(list_zip(features, center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d
    FROM points, centres
), labels AS (
    SELECT point_id, arg_min(features, (d, cluster_id)) AS features, arg_min(cluster_id, (d, cluster_id)) AS cluster_id
    FROM distances GROUP BY point_id
), coords AS (
    SELECT cluster_id, unnest(range(1, 9)) AS i, unnest(features) AS x FROM labels
), means AS (
    SELECT cluster_id, list(m ORDER BY i) AS center
    FROM (SELECT cluster_id, i, avg(x) AS m FROM coords GROUP BY cluster_id, i)
    GROUP BY cluster_id
)
SELECT centres.cluster_id, coalesce(means.center, centres.center) AS center
FROM centres LEFT JOIN means USING (cluster_id)
