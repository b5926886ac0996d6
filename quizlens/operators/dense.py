"""Dense points and Euclidean k-means.

Points are lines of space-separated coordinates; centres are few (k rows of
the centre file). The centres are brought to the driver and travel with one
vectorized function that compares whole Arrow batches of points with them.
Assignment is therefore a projection: no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from quizlens.functions.strings import DECIMAL_PATTERN, INTEGER_PATTERN, format_double

# Distances held at once while a batch of points is compared with the centres.
BLOCK_VALUES = 4_000_000

CENTRE_SCHEMA = StructType([
    StructField("cluster_id", IntegerType(), False),
    StructField("center", ArrayType(DoubleType(), False), False),
])

Centres = list[tuple[int, list[float]]]


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def check_points(lines: DataFrame, dim: int, line_col: str = "line", id_col: str = "point_id") -> DataFrame:
    """Point lines with their features and a `reason` (null for a clean point).

    A clean line is exactly `dim` finite decimal numbers separated by single
    spaces.
    """
    fields = F.split(F.col(line_col), " ", -1)
    readable = F.forall(fields, lambda f: f.rlike(DECIMAL_PATTERN))
    features = F.transform(fields, lambda f: f.cast("double"))
    reason = (
        F.when(F.col(line_col) == "", F.lit("empty"))
        .when(F.size(fields) != dim, F.lit("wrong_length"))
        .when(~readable, F.lit("unreadable"))
        .when(~F.forall(features, _finite), F.lit("non_finite"))
    )
    return lines.select(id_col, line_col, F.when(reason.isNull(), features).alias("features"), reason.alias("reason"))


def read_dense_points(lines: DataFrame, dim: int) -> DataFrame:
    """(point_id, features) of every clean point line."""
    return check_points(lines, dim).where(F.col("reason").isNull()).select("point_id", "features")


def rejected_points(lines: DataFrame, dim: int) -> DataFrame:
    """(point_id, line, reason) of the lines that are not clean points."""
    return check_points(lines, dim).where(F.col("reason").isNotNull()).select("point_id", "line", "reason")


def parse_centres(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(cluster_id, center, ok) from 'id TAB x1 x2 ...' lines (a TAB counts as a space)."""
    fields = F.split(F.regexp_replace(F.col(line_col), "\t", " "), " ", -1)
    coords = F.slice(fields, 2, F.size(fields))
    ok = (F.get(fields, 0).rlike(INTEGER_PATTERN)
          & F.get(fields, 0).try_cast("int").isNotNull()
          & (F.size(fields) >= 2)
          & F.forall(coords, lambda f: f.rlike(DECIMAL_PATTERN))
          & F.forall(F.transform(coords, lambda f: f.cast("double")), _finite))
    return lines.select(
        F.get(fields, 0).try_cast("int").alias("cluster_id"),
        F.transform(coords, lambda f: f.try_cast("double")).alias("center"),
        ok.alias("ok"),
        F.col(line_col).alias("line"),
    )


def read_dense_centroids(lines: DataFrame) -> DataFrame:
    """(cluster_id, center) from the centre file; fails on unreadable, conflicting or ragged lines.

    Lines with the same id and coordinates are one centre.
    """
    parsed = parse_centres(lines).dropDuplicates(["cluster_id", "center", "ok"])
    stats = parsed.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("bad"),
        F.count_distinct("cluster_id").alias("ids"),
        F.min(F.size("center")).alias("min_dim"),
        F.max(F.size("center")).alias("max_dim"),
    ).first()
    if stats["bad"]:
        bad = parsed.where(~F.col("ok")).select("line").first()["line"]
        raise ValueError(f"unreadable or non-finite centre line: {bad!r}")
    if stats["ids"] != stats["n"]:
        raise ValueError("a centre id occurs with different coordinates")
    if stats["min_dim"] != stats["max_dim"]:
        raise ValueError(f"centres differ in length ({stats['min_dim']} to {stats['max_dim']} coordinates)")
    return parsed.select("cluster_id", "center")


def collect_centres(centres: DataFrame) -> Centres:
    """The centres as (cluster_id, coordinates) pairs, sorted by id.

    A centre set is small by nature (k rows).
    """
    rows = sorted(centres.select("cluster_id", "center").collect(), key=lambda r: r["cluster_id"])
    return [(int(r["cluster_id"]), [float(x) for x in r["center"]]) for r in rows]


def centres_frame(spark, centres: Centres) -> DataFrame:
    return spark.createDataFrame([(cid, list(c)) for cid, c in centres], CENTRE_SCHEMA)


def _nearest(features: Column, centres: Centres) -> Column:
    """struct(d, id) of the nearest centre: least squared distance, then lowest id."""
    if not centres:
        raise ValueError("no centres")
    ordered = sorted(centres)
    ids = np.array([cid for cid, _ in ordered], dtype=np.int32)
    coords = np.array([c for _, c in ordered], dtype=np.float64)
    rows = max(1, BLOCK_VALUES // len(ids))

    def nearest(points: pd.Series) -> pd.DataFrame:
        least, best = [np.empty(0)], [np.empty(0, dtype=np.int32)]
        for at in range(0, len(points), rows):
            x = np.stack(points.iloc[at:at + rows].to_numpy())
            distances = np.zeros((len(x), len(ids)))
            for i in range(coords.shape[1]):
                distances += (x[:, i, None] - coords[None, :, i]) ** 2
            first = distances.argmin(axis=1)
            least.append(distances[np.arange(len(x)), first])
            best.append(ids[first])
        return pd.DataFrame({"d": np.concatenate(least), "id": np.concatenate(best)})

    nearest.__annotations__ = {"points": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(nearest, "d double, id int")(features)


def nearest_centre(features: Column, centres: Centres) -> Column:
    """cluster_id of the nearest centre; an exact tie goes to the lowest id."""
    return _nearest(features, centres)["id"]


def assign_euclidean(points: DataFrame, centres: Centres, keep: Sequence[str] = ("point_id",)) -> DataFrame:
    """(keep..., cluster_id): every point's nearest centre."""
    return points.select(*keep, nearest_centre(F.col("features"), centres).alias("cluster_id"))


def update_dense_centroids(assigned: DataFrame, previous: Centres, dim: int) -> DataFrame:
    """(cluster_id, center): the mean of each centre's members.

    Points carry `features` and `cluster_id`. Means are combined map-side per
    coordinate, so a cluster holding most points costs one partial row per
    task. A centre without members keeps its previous coordinates.
    """
    spark = assigned.sparkSession
    means = assigned.groupBy("cluster_id").agg(
        F.array(*[F.avg(F.get(F.col("features"), i)) for i in range(dim)]).alias("mean")
    )
    old = centres_frame(spark, previous)
    joined = F.broadcast(old).join(means, "cluster_id", "left")
    return joined.select("cluster_id", F.coalesce("mean", "center").alias("center"))


def centroid_shift(old: DataFrame, new: DataFrame, threshold: float) -> DataFrame:
    """(shift, converged): summed squared movement over all centres and coordinates."""
    pair = old.select("cluster_id", F.col("center").alias("a")).join(
        new.select("cluster_id", F.col("center").alias("b")), "cluster_id"
    )
    moved = F.aggregate(F.zip_with("a", "b", lambda x, y: (y - x) * (y - x)), F.lit(0.0), lambda acc, v: acc + v)
    total = pair.agg(F.coalesce(F.sum(moved), F.lit(0.0)).alias("shift"))
    return total.select("shift", (F.col("shift") < F.lit(float(threshold))).alias("converged"))


def shift_between(old: Centres, new: Centres) -> float:
    """The same shift computed on two collected centre sets."""
    new_by_id = dict(new)
    return float(sum((b - a) ** 2 for cid, c in old for a, b in zip(c, new_by_id[cid])))


def cluster_cost(points: DataFrame, centres: Centres) -> DataFrame:
    """(cost, points): summed squared distance of every point to its nearest centre."""
    best = _nearest(F.col("features"), centres)
    return points.agg(F.coalesce(F.sum(best["d"]), F.lit(0.0)).alias("cost"), F.count(F.lit(1)).alias("points"))


def centre_fields(centres: DataFrame) -> DataFrame:
    """(cluster_id, coords): coordinates as space-separated text that reads back exactly."""
    return centres.select("cluster_id", F.array_join(F.transform("center", format_double), " ").alias("coords"))


def centre_lines(centres: DataFrame) -> DataFrame:
    """(cluster_id, value): 'id TAB x1 x2 ...' lines whose numbers read back exactly."""
    fields = centre_fields(centres)
    return fields.select("cluster_id", F.concat(F.col("cluster_id").cast("string"), F.lit("\t"), "coords").alias("value"))
