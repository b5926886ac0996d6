"""Cosine k-means over sparse vectors in long form.

Documents are (doc_id, term_id, weight) rows and centroids (cluster_id,
term_id, weight) rows. The similarity of a document and a centroid is their dot
product over shared terms divided by both Euclidean lengths, computed as an
equi-join on the term: only shared terms meet, and each document entry meets at
most one row per cluster.

Assignment rule: the centroid with the greatest defined similarity strictly
above 0, ties to the lowest cluster id; a document with no such centroid (no
shared term, only zero or negative similarity, a zero vector) gets cluster 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quizlens.operators.sparse import vector_norms

# Centroid means at or below this value are dropped before rounding.
PRUNE_AT = 1e-5
# Centroid weights keep this many decimals.
CENTROID_DECIMALS = 8


def sample_seed_ids(doc_ids: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id): k candidates, ranked by md5('<seed>:<doc_id>') then doc_id.

    Each task keeps only its own k best rows before the final merge, so this
    never sorts the candidates. The k ids (a count fixed by the caller) are
    brought to the driver, which makes the choice stable for every later use.
    Fails when there are fewer than k candidates.
    """
    spark = doc_ids.sparkSession
    rank = F.md5(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")))
    chosen = doc_ids.select("doc_id").orderBy(rank, "doc_id").limit(k).collect()
    if len(chosen) < k:
        raise ValueError(f"k={k} exceeds the {len(chosen)} candidate documents")
    schema = StructType([StructField("doc_id", LongType(), False)])
    return spark.createDataFrame([(r["doc_id"],) for r in chosen], schema)


def number_seeds(spark: SparkSession, seed_ids: DataFrame, vector_ids: DataFrame) -> DataFrame:
    """(cluster_id, doc_id): sampled documents that have a vector, numbered by doc_id from 0."""
    present = vector_ids.select("doc_id").join(F.broadcast(seed_ids.select("doc_id")), "doc_id", "left_semi")
    ids = sorted(r["doc_id"] for r in present.distinct().collect())
    schema = StructType([StructField("cluster_id", IntegerType(), False), StructField("doc_id", LongType(), False)])
    return spark.createDataFrame(list(enumerate(ids)), schema)


def seed_centroids(long: DataFrame, numbered: DataFrame, key_col: str = "term_id") -> DataFrame:
    """(cluster_id, key, weight): the numbered seed documents' vectors as centroids."""
    seeds = long.join(F.broadcast(numbered), "doc_id")
    return seeds.select("cluster_id", key_col, "weight")


def assign_cosine(long: DataFrame, norms: DataFrame, centroids: DataFrame, doc_col: str = "doc_id",
                  key_col: str = "term_id") -> DataFrame:
    """(doc, cluster_id) for every document of `norms` by the assignment rule (see nearest_centroids)."""
    return nearest_centroids(long, norms, centroids, doc_col, key_col).select(doc_col, "cluster_id")


def nearest_centroids(long: DataFrame, norms: DataFrame, centroids: DataFrame, doc_col: str = "doc_id",
                      key_col: str = "term_id") -> DataFrame:
    """(doc, cluster_id, similarity) for every document of `norms` by the assignment rule.

    Each document entry meets the centroids that hold its term, and their products
    are summed per document and cluster, so the plan is the same for any number of
    clusters. `long` and `norms` should share a hash partitioning on the document.
    While the centroids are small enough for Spark to broadcast, all of it then runs
    inside those partitions. Without centroids every document gets cluster 0.
    A document that gets cluster 0 for want of a similar centroid has similarity 0.
    """
    lengths = vector_norms(centroids, "cluster_id").withColumnRenamed("norm", "_length")
    entries = centroids.select("cluster_id", key_col, F.col("weight").alias("_weight"))
    dots = long.join(entries, key_col).groupBy(doc_col, "cluster_id").agg(
        F.sum(F.col("weight") * F.col("_weight")).alias("_dot"))
    sim = F.try_divide(F.col("_dot"), F.col("norm") * F.col("_length"))
    # One length per cluster: bounded by their number.
    sims = dots.join(F.broadcast(lengths), "cluster_id").join(norms, doc_col).select(doc_col, "cluster_id", sim.alias("sim"))
    best = sims.where((F.col("sim") > 0) & ~F.isnan("sim")).groupBy(doc_col).agg(
        F.max(F.struct("sim", (-F.col("cluster_id")).alias("neg_id"))).alias("_best"))
    labels = norms.join(best, doc_col, "left")
    return labels.select(doc_col, F.coalesce(-F.col("_best.neg_id"), F.lit(0)).cast("int").alias("cluster_id"),
                         F.coalesce("_best.sim", F.lit(0.0)).alias("similarity"))


def round_weight(col):
    """Round to CENTROID_DECIMALS decimals, halves to even."""
    return F.bround(col, CENTROID_DECIMALS)


def update_sparse_centroids(long: DataFrame, labels: DataFrame, doc_col: str = "doc_id",
                            key_col: str = "term_id") -> DataFrame:
    """(cluster_id, key, weight): pruned, rounded means of each cluster's members.

    A mean is the members' summed weight for the key divided by the number of
    members (absent entries count as 0). Means at or below PRUNE_AT are dropped,
    the rest rounded. Sums are combined map-side, so a cluster holding a large
    share of the documents costs one partial row per (cluster, key) and task.
    """
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
    sums = (long.join(labels, doc_col)
            .groupBy("cluster_id", key_col)
            .agg(F.sum("weight").alias("total")))
    # One row per cluster: bounded by k.
    means = sums.join(F.broadcast(sizes), "cluster_id").select(
        "cluster_id", key_col, (F.col("total") / F.col("members")).alias("mean")
    )
    kept = means.where(F.col("mean") > PRUNE_AT)
    return kept.select("cluster_id", key_col, round_weight(F.col("mean")).alias("weight"))


def changed_centroids(old: DataFrame, new: DataFrame, key_col: str = "term_id") -> DataFrame:
    """(side, cluster_id, key, weight): rows of either set without an exact match in the other."""
    cols = ["cluster_id", key_col, "weight"]
    gone = old.select(*cols).exceptAll(new.select(*cols)).select(F.lit("old").alias("side"), *cols)
    added = new.select(*cols).exceptAll(old.select(*cols)).select(F.lit("new").alias("side"), *cols)
    return gone.unionByName(added)


def centroids_equal(old: DataFrame, new: DataFrame, key_col: str = "term_id") -> bool:
    """True when both centroid sets hold exactly the same rows.

    Centroid sets hold one row per (cluster_id, key), so one full outer join on
    that key finds every difference; only whether one exists reaches the driver.
    """
    keys = ["cluster_id", key_col]
    both = old.select(*keys, F.col("weight").alias("_old")).join(
        new.select(*keys, F.col("weight").alias("_new")), keys, "full")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).isEmpty()
