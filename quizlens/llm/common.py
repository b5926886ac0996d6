"""Helpers the training-data operators share: stored tables and per-text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizlens.config import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to the cluster's shared folder and return the stored table.

    What follows reads the table instead of repeating the work behind it, and it
    outlives the executors that made it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """df without columns of these names in any case, so that an operator can add its own."""
    taken = {n.lower() for n in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def where_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of docs for which an operator's result meets a condition, with the columns they had.

    find gets doc_id and text, and may add any columns.
    """
    whole = F.struct(*[f"`{c}`" for c in docs.columns]).alias("whole_row")
    return find(docs.select("doc_id", "text", whole)).where(condition).select("whole_row.*")


def per_text(make: Callable[[], Callable[[str | None], tuple]], returns: str):
    """A vectorized UDF that maps a text to one struct.

    make() runs once per task, so that dictionaries, automata and other costly
    state are built once; the function it returns gets each text (or None) and
    gives the struct's values in order.
    """
    schema = StructType.fromDDL(returns)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = make()
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=schema.names)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, schema)
