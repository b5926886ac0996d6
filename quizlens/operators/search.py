"""Ranked phrase search over term lists, by a stored positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Constants of the BM25 score: how fast further occurrences count less, and how much longer documents do.
K1 = 1.2
B = 0.75


def build_index(lists: DataFrame, path: str) -> None:
    """Store an index of (id, terms) rows under a new folder; rows without terms are no documents.

    It has a row for each term and document with the term's places, and one
    row with the number of documents and their mean length.
    """
    documents = lists.where(F.size("terms") > 0)
    places = documents.select("id", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))
    postings = places.groupBy("term", "id", "length").agg(F.sort_array(F.collect_list("place")).alias("places"))
    # Sorted files let a search skip those that hold none of its terms.
    postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id").write.parquet(f"{path}/postings")
    documents.agg(F.count("*").alias("documents"), F.avg(F.size("terms")).alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, phrases: DataFrame, k: int = 10) -> DataFrame:
    """(phrase, rank, id, score): the k documents that best match each of the (phrase, terms) rows.

    A phrase occurs where its terms stand side by side; overlapping occurrences all
    count. The score is BM25, ties go to the lower id.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    parts = phrases.where(F.size("terms") > 0).select("phrase", F.size("terms").alias("parts"), F.posexplode("terms").alias("part", "term"))
    found = spark.read.parquet(f"{path}/postings").join(parts, "term")
    # Where the phrase would begin for this term to stand in its place.
    begins = F.transform("places", lambda p: p - F.col("part"))
    together = found.groupBy("phrase", "parts", "id", "length").agg(F.collect_list(begins).alias("begins")).where(F.size("begins") == F.col("parts"))
    common = F.aggregate("begins", F.get("begins", F.lit(0)), lambda left, places: F.array_intersect(left, places))
    matches = together.select("phrase", "id", "length", F.size(common).alias("f")).where("f > 0")
    holding = F.count("*").over(Window.partitionBy("phrase"))
    rarity = F.log(1 + (totals["documents"] - holding + 0.5) / (holding + 0.5))
    length = F.col("length") / F.lit(totals["mean_length"] or 1.0)
    score = rarity * (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B + B * length))
    scored = matches.withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "id"))
    return scored.select("phrase", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
