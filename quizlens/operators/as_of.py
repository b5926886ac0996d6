"""As-of join: give each event the version that was valid at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.sources.text import save_table


def last_version(events: DataFrame, versions: DataFrame, key: str, time: str, value: str, order: Sequence[str] = ()) -> DataFrame:
    """events with `value`: that of the key's latest version whose time isn't after the event's.

    Of versions with one time, the last by the `order` columns counts. value is
    null where there is no such version, or the key or the event's time is null.

    Events and versions are sorted together by key and time over all tasks, and each
    event takes the last version before it. A key may hold any share of
    the rows: where it spreads over several tasks, each hands its last version on.
    """
    spark = events.sparkSession
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    payload = [c for c in events.columns if c not in (key, time)]
    rows = events.where(known).select(key, time, F.struct(F.lit(1).alias("kind"), *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in order]).alias("_at"),
                                      F.lit(None).cast(versions.schema[value].dataType).alias(value), F.struct(*payload).alias("_event"))
    edits = versions.where(known).select(key, time, F.struct(F.lit(0).alias("kind"), *order).alias("_at"), value,
                                         F.lit(None).cast(rows.schema["_event"].dataType).alias("_event"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Events of one moment part by hash, so that they needn't meet in one task.
    both = rows.unionByName(edits).withColumn("_tie", F.when(F.col("_event").isNotNull(), F.xxhash64("_event")))
    placed = save_table(both.repartitionByRange(n, key, time, "_at", "_tie").withColumn("_part", F.spark_partition_id()).drop("_tie"),
                        run_folder(spark, "as-of"))
    version = F.when(F.col("_event").isNull(), F.struct(value))
    here = Window.partitionBy(key, "_part").orderBy(time, "_at")
    found = placed.withColumn("_here", F.last(version, ignorenulls=True).over(here))
    parts = placed.groupBy(key, "_part").agg(F.max(F.when(F.col("_event").isNull(), F.struct(time, "_at", value))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = parts.select(key, "_part", F.last("_last", ignorenulls=True).over(before).alias("_before")).where("_before is not null")
    joined = found.where("_event is not null").join(handed, [key, "_part"], "left").select(
        key, time, "_event.*", F.when(F.col("_here").isNotNull(), F.col(f"_here.{value}")).otherwise(F.col(f"_before.{value}")).alias(value))
    unknown = events.where(~known).withColumn(value, F.lit(None).cast(versions.schema[value].dataType))
    return joined.unionByName(unknown).select(*events.columns, value)
