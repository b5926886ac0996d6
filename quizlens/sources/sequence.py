"""Hadoop SequenceFile interchange for key/value tables (vectors, centroids, labels).

SequenceFiles are written and read through Spark's RDD API, the only PySpark
path to them, so rows pass through Python workers one partition at a time.
Use them only to exchange data with tools that need the format; parquet is the
native store. Integer keys are written as IntWritable, 64-bit keys as Text
(PySpark picks the key class per value, which cannot force LongWritable), and
values as Text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from quizlens.sources import files


def write_sequence_table(df: DataFrame, path: str, key: str = "key", value: str = "value",
                         mode: str = "overwrite") -> None:
    """Write (key, value) rows as a SequenceFile folder.

    With mode 'overwrite' it takes the place of an older one (see files.write_whole).
    """
    int_key = isinstance(df.schema[key].dataType, IntegerType)
    key_col = F.col(key) if int_key else F.col(key).cast("string")
    pairs = df.select(key_col.alias("k"), F.col(value).cast("string").alias("v"))
    rows = pairs.rdd.map(lambda row: (row["k"], row["v"]))
    files.write_whole(df.sparkSession, path, rows.saveAsSequenceFile, mode)


def read_sequence_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a SequenceFile folder of (key, value) into the given two-column schema."""
    key_name, value_name = schema.fieldNames()
    raw = spark.sparkContext.sequenceFile(path).map(lambda kv: (str(kv[0]), str(kv[1])))
    table = spark.createDataFrame(raw, f"{key_name} string, {value_name} string")
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
