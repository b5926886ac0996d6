"""Sources and sinks: SequenceFiles, iteration history, keyed tables, vector tables."""

import pytest

from quizlens.plans.text_jobs import export_centroids, write_vector_table
from quizlens.sources.history import IterationHistory
from quizlens.sources.sequence import read_sequence_table, write_sequence_table
from tests.helpers import rows_of


def test_sequence_file_round_trip(spark, scratch):
    rows = spark.createDataFrame([(1, "0:1.5/"), (2, "3:2/")], "key int, value string")
    write_sequence_table(rows, f"{scratch}/seq")
    assert rows_of(read_sequence_table(spark, f"{scratch}/seq", rows.schema)) == rows_of(rows)
    big = spark.createDataFrame([(2**40, "x"), (7, "y")], "key bigint, value string")
    write_sequence_table(big, f"{scratch}/seq")
    assert rows_of(read_sequence_table(spark, f"{scratch}/seq", big.schema)) == rows_of(big)
    with pytest.raises(FileExistsError):
        write_sequence_table(big, f"{scratch}/seq", mode="error")


def test_history_replaces_one_iteration(spark, scratch):
    history = IterationHistory(spark, f"{scratch}/history")
    a = spark.createDataFrame([(0, 1, 1.0)], "cluster_id int, term_id bigint, weight double")
    b = spark.createDataFrame([(0, 1, 2.0)], "cluster_id int, term_id bigint, weight double")
    history.write(0, a)
    history.write(1, a)
    history.write(1, b)
    assert history.iterations() == [0, 1]
    assert rows_of(history.read_all(), ["iteration", "weight"]) == [(0, 1.0), (1, 2.0)]


def test_vector_table_is_replaced(spark, scratch):
    first = spark.createDataFrame([(1, "0:1/"), (2, "1:2/")], "key bigint, value string")
    write_vector_table(first, f"{scratch}/vectors")
    second = spark.createDataFrame([(3, "0:3/")], "key bigint, value string")
    assert rows_of(write_vector_table(second, f"{scratch}/vectors")) == [(3, "0:3/")]


def test_centroid_text_has_at_most_eight_decimals(spark):
    cents = spark.createDataFrame([(0, 1, 0.123456789), (0, 0, 2.0), (1, 5, 1e-5)],
                                  "cluster_id int, term_id bigint, weight double")
    assert rows_of(export_centroids(cents)) == [("0", "0:2/1:0.12345679/"), ("1", "5:0.00001/")]
