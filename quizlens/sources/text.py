"""Text line sources and sinks: plain lines, TAB-separated pairs, parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one parquet table named `name` from a folder of tables.

    Parquet splits only at row-group boundaries, so a small table stored as one
    row group scans in one task, and all per-line parsing after it runs there.
    With `spread`, a scan with fewer partitions than the cluster has cores is
    dealt round-robin over that many partitions first. A large table already
    scans in at least that many tasks and is left as it is.
    """
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if table.rdd.getNumPartitions() < cores:
            table = table.repartition(cores)
    return table


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of every text file under the given paths, as column `value`.

    Lines keep their text exactly; empty and repeated lines are rows too.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths))


def split_pairs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep 'key TAB value' lines as (key, value).

    Trailing TABs are ignored, the rest is split on TAB with no quoting, and a
    line is kept only with exactly two fields, the second not empty. The key
    may be empty. Fields are not trimmed.
    """
    fields = F.split(F.regexp_replace(F.col(value_col), "\t+$", ""), "\t", -1)
    return (
        lines.select(fields.alias("_f"))
        .where((F.size("_f") == 2) & (F.get("_f", 1) != ""))
        .select(F.get("_f", 0).alias("key"), F.get("_f", 1).alias("value"))
    )


def read_pairs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read TAB-separated pair files written by earlier jobs as (key, value)."""
    return split_pairs(read_lines(spark, paths))


def _breaks(name: str) -> Column:
    """Whether a value would break the line format."""
    return F.coalesce(F.col(name).cast("string").rlike("[\t\n\r]"), F.lit(False))


def _checked(col: Column, name: str) -> Column:
    """The column itself, or a task failure when it holds TAB, LF or CR."""
    return F.when(
        _breaks(name),
        F.raise_error(F.concat(F.lit(f"{name} holds a TAB or line break: "), F.col(name))),
    ).otherwise(col)


def write_lines(df: DataFrame, path: str, columns: Sequence[str], mode: str = "errorifexists", aside: str | None = None) -> None:
    """Write rows as TAB-joined text lines, one line per row.

    A value holding TAB, LF or CR would break the line format, so the write
    fails and leaves no output. With `aside`, such rows are stored as a table in
    that new folder instead, with the name of the first such column as `reason`.
    With the default mode an existing folder is an error; with mode='overwrite'
    the new lines take its place once all are written (see files.write_whole).
    """
    if mode != "overwrite" and files.exists(df.sparkSession, path):
        raise FileExistsError(f"output folder {path} already exists")
    if aside:
        reason = F.coalesce(*[F.when(_breaks(c), F.lit(f"{c} holds a TAB or line break")) for c in columns])
        df.select(*columns, reason.alias("reason")).where("reason is not null").write.parquet(aside)
        df = df.where(reason.isNull())
    text = [_checked(F.coalesce(F.col(c).cast("string"), F.lit("")), c) for c in columns]
    line = F.concat_ws("\t", *text).alias("value")
    files.write_whole(df.sparkSession, path, df.select(line).write.text, mode)


def write_pairs(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists", aside: str | None = None) -> None:
    """Write 'key TAB value' lines (see write_lines)."""
    write_lines(df, path, [key, value], mode, aside)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write df as parquet and return the stored table read back.

    Downstream work then reads the stored result instead of recomputing its
    lineage, which also survives the loss of executors. An older table stays in
    place until the new one is complete (see files.write_whole), so df may read it.
    """
    if mode == "overwrite" and files.exists(df.sparkSession, path):
        files.write_whole(df.sparkSession, path, df.write.parquet, mode)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
