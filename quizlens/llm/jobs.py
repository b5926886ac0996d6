"""Whole jobs over the tables documents, benchmark, labels and pages.

Each takes (spark, data_dir), reads data_dir/<table>.parquet and returns one row
per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.llm import (decontamination, html_text, licenses, mixing, near_duplicates, quality, secrets, sharding, token_counts,
                          toxicity, warc)

SHARDS = 24
MAX_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources, weighted 1, 2, 3 in turn, and count the words that the mix holds of each document."""
    rows = mixing.count_words(_table(spark, data_dir, "documents"), F.struct("text").alias("doc"))
    found = mixing.source_words(rows)
    sources = mixing.plan_sources(found, mixing.weigh_in_turn(found))
    taken = mixing.words_taken(mixing.mix_stretches(rows, sources))
    targets = F.broadcast(spark.createDataFrame([(s.name, s.words, s.target) for s in sources],
                                                "name string, source_size long, target double"))
    return (
        rows.join(taken, "row", "left").join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", F.col("words").alias("size"), "source_size", "target",
                F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in each document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda p: p["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("base", lambda p: p["start"])
    return found.select("doc_id", "n_words", "licenses", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def scan_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the known forms, and all places."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda these: F.array_join(F.transform(these, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        places("secrets").alias("spans"), count("novel"))


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it and its host pass."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "host_rate")


def _remainder(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; held_out marks the other fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(_remainder("doc_id") != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_remainder("doc_id") == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = decontamination.find_benchmark_passages(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                                    _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    path = run_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents, shuffled, into 24 shards of equal row counts and list where each went."""
    written = sharding.sharded(_table(spark, data_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document and the smallest id of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def extract_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
