"""Numbers for the rows of a large sorted table, without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the row's place in its partition in this many low bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str, partitions: int | None = None) -> DataFrame:
    """df with its rows numbered from 0 in the given order, which must leave no ties.

    Rows are range-partitioned and sorted within each partition, so every
    partition holds one contiguous run of the order. A row's number is its
    position inside its partition plus the number of rows in all earlier
    partitions; only one count per partition goes through a small window, and
    no task ever sorts the whole table.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
        .checkpoint(eager=True)
    )
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    # One row per partition, so the offsets table is bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_offset") + local).alias(name))
