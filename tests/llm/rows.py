"""Small document tables the tests build. All texts are made up, credentials included."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                   StructField("source", StringType()), StructField("n_chars", LongType())])


def docs_of(spark, rows):
    """A table with the columns of documents from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1]) if r[1] else 0) for r in rows]
    return spark.createDataFrame(full, DOCS)


def read(data_root, sf, table):
    """A test table as a list of dicts, read without Spark."""
    import pyarrow.parquet as pq
    return pq.read_table(f"{data_root}/{sf}/{table}.parquet").to_pylist()
