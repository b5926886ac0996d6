"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns the rows that go on. Its
result is written and read again before the next one, so a lost executor costs
no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.common import stored, where_found
from quizlens.llm.decontamination import find_benchmark_passages
from quizlens.llm.mixing import mix_documents
from quizlens.llm.near_duplicates import drop_near_duplicates
from quizlens.llm.sharding import sharded
from quizlens.llm.toxicity import learn_toxicity, score_toxicity

SHARDS = 24
MIX_BLOCK_WORDS = 2_048


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return where_found(docs, lambda rows: score_toxicity(rows, model), "toxicity < 0.5")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return where_found(docs, lambda rows: find_benchmark_passages(rows, benchmark), "n_hit = 0")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stretches of documents in the proportions of the mix."""
    return mix_documents(docs, block_words=MIX_BLOCK_WORDS, slots_per_shard=512).select([f"`{c}`" for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents in random order, with their shard and slot."""
    return sharded(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_contaminated),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from data_dir/documents.parquet on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
