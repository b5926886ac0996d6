"""Session settings and the shared working folder of a job run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add RECOMMENDED_CONF to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Every executor must reach it, so it is where jobs write tables that cut
    lineage and the outputs of a run.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{shared_root(spark)}/quizlens/{job}-{uuid.uuid4().hex[:16]}"
