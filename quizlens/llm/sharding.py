"""Two-pass external shuffle: put rows into shards in random order.

The first pass scatters rows over buckets that fit in memory, by a seeded hash.
The second shuffles each bucket (Spark's shuffle() is a Fisher-Yates shuffle) and
writes it. Buckets follow one another, and the row's place in that order gives
its shard and slot, so shards differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.llm.common import stored, without

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(docs: DataFrame, path: str, shards: int, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write docs to path as folders shard=0, shard=1, ... and return the written rows.

    docs needs `doc_id` and `text`. The result has its columns, then `shard` and
    `slot`, the row's place in its shard, without gaps from 0. Shard sizes differ by
    one row at most; with fewer rows than shards some shards are empty. Null ids and
    texts are scattered like others, and so are rows equal in id and text that
    together exceed a bucket. Columns of docs named `shard` or `slot` are replaced.
    """
    docs = without(docs, "shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash")
    # Equal rows share a hash. One that exceeds a bucket is kept by itself, the others are only summed up.
    by_hash = docs.groupBy(hashed).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    sums = stored(by_hash.groupBy(F.when(F.col("bytes") > bucket_bytes, F.col("_hash")).alias("_hash")).agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")), "hash-sizes")
    total = sums.agg(F.sum("bytes").alias("bytes"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    row = F.struct(F.xxhash64(F.lit(seed + 1), "doc_id", "text").alias("_order"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("_doc"))
    rows = spread_repeats(docs.select(hashed, row.alias("_row")), sums.where("_hash is not null").select("_hash"), seed)
    bucket = F.pmod("_hash", F.lit(buckets)).cast("int").alias("_bucket")

    starts = bucket_starts(rows.select(bucket).groupBy("_bucket").agg(F.count("*").alias("_n")))
    gathered = (
        rows.select(bucket, "_row").repartitionById(buckets, "_bucket")
        .groupBy("_bucket").agg(F.collect_list("_row").alias("_rows"))
        .join(F.broadcast(starts), "_bucket")  # 12 bytes for each bucket_bytes of the input
    )
    # A fixed order before the shuffle makes runs over the same rows agree.
    by_order = F.array_sort("_rows", lambda a, b: F.when(a["_order"] < b["_order"], -1)
                            .when(a["_order"] > b["_order"], 1).otherwise(0))
    shuffled = (
        gathered.select("_bucket", "_start", by_order.alias("_rows")).sortWithinPartitions("_bucket")
        .select("_start", F.posexplode(F.shuffle("_rows", F.lit(seed))).alias("_at", "_row"))
    )
    shard = F.expr(f"({shards}L * (_start + _at + 1) - 1) div {max(total['rows'], 1)}L")
    placed = shuffled.select("_row._doc", shard.cast("int").alias("shard"), (F.col("_start") + F.col("_at")).alias("place"))
    first = F.expr(f"(shard * {total['rows']}L) div {shards}L")
    placed = placed.select("_doc.*", "shard", (F.col("place") - first).alias("slot"))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    fields = [*placed.drop("shard").schema, placed.schema["shard"]]
    written = docs.sparkSession.read.schema(type(placed.schema)(fields)).parquet(path)
    return written.select(*[f"`{c}`" for c in docs.columns], "shard", "slot")


def spread_repeats(rows: DataFrame, large: DataFrame, seed: int) -> DataFrame:
    """(_hash, _row) with a new hash for each row whose hash is in large, so that such rows part."""
    if large.isEmpty():
        return rows
    large = F.broadcast(large)  # 8 bytes for each bucket_bytes of the input at most
    # Row numbers hang on how tasks read the rows, so they are stored before use.
    repeats = stored(rows.join(large, "_hash", "left_semi").withColumn("_number", F.monotonically_increasing_id()), "repeated-rows")
    parted = repeats.select(F.xxhash64(F.lit(seed), "_hash", "_number").alias("_hash"), "_row")
    return rows.join(large, "_hash", "left_anti").select("_hash", "_row").unionAll(parted)


def bucket_starts(counts: DataFrame, group: int = 1_000) -> DataFrame:
    """(_bucket, _start): how many rows lie in the buckets before each, from (_bucket, _n).

    Sums run over groups of buckets first, so that no task needs them all.
    """
    counts = stored(counts.withColumn("_group", F.expr(f"_bucket div {group}L")), "bucket-counts")
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy("_group").agg(F.sum("_n").alias("_n")).select(
        "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(groups, "_group")
    return stored(starts.select("_bucket", (F.col("_base") + F.col("_within")).alias("_start")), "bucket-starts")


def sharded(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """shuffle_into_shards into a fresh folder of the cluster's shared folder."""
    return shuffle_into_shards(docs, run_folder(docs.sparkSession, "shards"), shards, seed, bucket_bytes)
