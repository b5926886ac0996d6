"""Reference SQL (DuckDB dialect) for the dense k-means fit, ten passes unrolled.

Stopping never changes the sequence of centres: pass p turns centres e{p-1}
into e{p}. The run stops at the first pass whose shift is below 0.01, or at
pass 10, keeping e{passes-1} as the centres that went into the last pass.
"""

MAX_PASSES = 10
THRESHOLD = 0.01

_INPUTS = r"""
fields AS (SELECT point_id, line, string_split(line, ' ') AS f FROM point_lines),
points AS (
    SELECT point_id, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
    FROM fields
    WHERE line <> '' AND len(f) = 8
      AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
      AND list_bool_and(list_transform(f, lambda x: isfinite(CAST(x AS DOUBLE))))
), centre_fields AS (SELECT string_split(replace(line, chr(9), ' '), ' ') AS f FROM point_centroids),
e0 AS (
    SELECT DISTINCT CAST(f[1] AS INTEGER) AS cluster_id, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS center
    FROM centre_fields
)"""

# Pass {cur}: label points against e{prev}, average members per coordinate, shift.
_PASS = """, labels{cur} AS (
    SELECT point_id, arg_min(features, (d, cluster_id)) AS features, arg_min(cluster_id, (d, cluster_id)) AS cluster_id,
           min(d) AS d
    FROM (SELECT point_id, features, cluster_id,
                 list_sum(list_transform(list_zip(features, center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d
          FROM points, e{prev})
    GROUP BY point_id
), e{cur} AS (
    SELECT e{prev}.cluster_id, coalesce(m.center, e{prev}.center) AS center
    FROM e{prev} LEFT JOIN (
        SELECT cluster_id, list(mean ORDER BY i) AS center
        FROM (SELECT cluster_id, i, avg(x) AS mean
              FROM (SELECT cluster_id, unnest(range(1, 9)) AS i, unnest(features) AS x FROM labels{cur})
              GROUP BY cluster_id, i)
        GROUP BY cluster_id
    ) m USING (cluster_id)
), s{cur} AS (
    SELECT {cur} AS pass, sum(list_sum(list_transform(list_zip(a.center, b.center),
                                                      lambda p: (p[2] - p[1]) * (p[2] - p[1])))) AS shift
    FROM e{prev} a JOIN e{cur} b USING (cluster_id)
)"""


def _ctes() -> str:
    ctes = "WITH" + _INPUTS
    for p in range(1, MAX_PASSES + 1):
        ctes += _PASS.format(prev=p - 1, cur=p)
    shifts = " UNION ALL ".join(f"SELECT * FROM s{p}" for p in range(1, MAX_PASSES + 1))
    ctes += f""", shifts AS ({shifts}), stop AS (
    SELECT coalesce(min(pass) FILTER (WHERE shift < {THRESHOLD}), {MAX_PASSES}) AS passes FROM shifts
)"""
    return ctes


def _pick(column: str, offset: int) -> str:
    """The centres e{passes + offset} as a UNION over the possible pass counts."""
    return " UNION ALL ".join(
        f"SELECT cluster_id, center AS {column} FROM e{p + offset}, stop WHERE passes = {p}"
        for p in range(1, MAX_PASSES + 1)
    )


# Centres that went into the last pass, those it computed, passes and shift.
FIT_DENSE_KMEANS = _ctes() + f"""
SELECT cluster_id, center, next_center, CAST(passes AS INTEGER) AS passes, shift
FROM ({_pick("center", -1)}) JOIN ({_pick("next_center", 0)}) USING (cluster_id), stop
JOIN shifts ON shifts.pass = stop.passes"""

# Every clean point's label in the last pass.
CLUSTER_POINTS = _ctes() + "\n" + " UNION ALL ".join(
    f"SELECT point_id, CAST(cluster_id AS INTEGER) AS cluster_id FROM labels{p}, stop WHERE passes = {p}"
    for p in range(1, MAX_PASSES + 1)
)

# Summed squared distance of every clean point to the centre of its label.
DENSE_CLUSTER_COST = _ctes() + "\n" + " UNION ALL ".join(
    f"SELECT sum(d) AS cost, CAST(count(*) AS BIGINT) AS points FROM labels{p}, stop WHERE passes = {p} GROUP BY passes"
    for p in range(1, MAX_PASSES + 1)
)
