"""Folder-level helpers: existence checks, listing and outputs that appear whole.

They go through the Hadoop FileSystem of the session, so the same code works on
local disk, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder was written by a committed job (it holds _SUCCESS)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path; empty when path does not exist."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def write_whole(spark: SparkSession, path: str, write: Callable[[str], None], mode: str = "errorifexists") -> None:
    """Let write(folder) fill a new folder beside path, then rename it to path.

    A write that fails leaves path as it was. With mode='overwrite' an earlier
    output isn't deleted but renamed to _<name>.before-<id> in the same parent
    folder, which table readers skip; remove it once nobody reads it any more.
    Should a run stop between the two renames, the old output is there too.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode != "overwrite" and exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    parent, _, name = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex[:16]
    new, old = [f"{parent}/_{name}.{state}-{run}" if parent else f"_{name}.{state}-{run}" for state in ("new", "before")]
    try:
        write(new)
    except Exception:
        fs, made_here = _fs_path(spark, new)
        fs.delete(made_here, True)
        raise
    replaced = exists(spark, path)
    if replaced:
        if mode != "overwrite":
            raise FileExistsError(f"output folder {path} was made meanwhile; the new output is in {new}")
        _rename(spark, path, old)
    try:
        _rename(spark, new, path)
    except Exception:
        if replaced:
            _rename(spark, old, path)
        raise


def _rename(spark: SparkSession, path: str, target: str) -> None:
    fs, source = _fs_path(spark, path)
    if not fs.rename(source, _fs_path(spark, target)[1]):
        raise OSError(f"cannot rename {path} to {target}")
