"""Iteration history: one stored table per pass of an iterative job.

Each iteration lives in its own `iteration=N` folder of one partitioned parquet
table, and writing one replaces that one only. An iteration counts once its
write has committed, also when it holds no rows: a run stopped mid-write leaves
the completed iterations intact, and a new run can resume from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quizlens.sources import files


class IterationHistory:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def iterations(self) -> list[int]:
        found = []
        for name in files.child_folders(self.spark, self.path):
            if name.startswith("iteration=") and name[10:].isdigit() and files.is_complete(self.spark, f"{self.path}/{name}"):
                found.append(int(name[10:]))
        return sorted(found)

    def write(self, iteration: int, rows: DataFrame) -> DataFrame:
        """Store (or replace) one iteration and return it read back."""
        rows.write.mode("overwrite").parquet(f"{self.path}/iteration={int(iteration)}")
        return self.read(iteration)

    def read(self, iteration: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/iteration={int(iteration)}")

    def read_all(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
