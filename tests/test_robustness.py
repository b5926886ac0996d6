"""Folder tables, empty results, failed overwrites, stopped runs and odd texts."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from quizlens.functions.json import is_object, parse_object
from quizlens.operators import dense, exam, sparse
from quizlens.operators import text as textops
from quizlens.plans import cluster_jobs, dense_jobs, exam_jobs
from quizlens.sources import files, text
from quizlens.sources.history import IterationHistory
from quizlens.sources.sequence import read_sequence_table, write_sequence_table
from tests.helpers import rows_of


def test_equal_documents_all_get_cluster_0(spark, scratch):
    lines = [(i, i, "same words here") for i in range(30)]
    spark.createDataFrame(lines, "line_id long, doc_id long, value string").write.parquet(f"{scratch}/text_lines.parquet")
    labels = cluster_jobs.cluster_texts_job(spark, scratch).collect()
    assert len(labels) == 30 and {r.cluster_id for r in labels} == {0}


def test_history_keeps_an_empty_iteration(spark, scratch):
    history = IterationHistory(spark, f"{scratch}/history")
    rows = spark.createDataFrame([(1, 0.5)], "cluster_id int, weight double")
    history.write(0, rows)
    history.write(1, rows.limit(0))
    assert history.iterations() == [0, 1] and history.read(1).collect() == []
    history.write(0, rows.limit(0))
    assert history.read(0).collect() == []


def test_a_failed_overwrite_keeps_the_old_lines(spark, scratch):
    good = spark.createDataFrame([("a", "1")], "k string, v string")
    text.write_pairs(good, f"{scratch}/out", "k", "v")
    with pytest.raises(Exception, match="TAB"):
        text.write_pairs(good.withColumn("v", F.lit("x\ty")), f"{scratch}/out", "k", "v", mode="overwrite")
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["a\t1"]


def test_any_failed_write_keeps_the_old_table(spark, scratch):
    rows = spark.createDataFrame([(1, "0:1/")], "key bigint, value string")
    broken = rows.withColumn("value", F.raise_error(F.lit("made to fail")).cast("string"))
    text.save_table(rows, f"{scratch}/table")
    write_sequence_table(rows, f"{scratch}/seq")
    for write in (lambda: text.save_table(broken, f"{scratch}/table", "overwrite"), lambda: write_sequence_table(broken, f"{scratch}/seq")):
        with pytest.raises(Exception, match="made to fail"):
            write()
    assert rows_of(spark.read.parquet(f"{scratch}/table")) == rows_of(rows)
    assert rows_of(read_sequence_table(spark, f"{scratch}/seq", rows.schema)) == rows_of(rows)
    assert sorted(files.child_folders(spark, scratch)) == ["seq", "table"]


def test_a_table_can_be_rewritten_from_itself(spark, scratch):
    table = text.save_table(spark.range(3), f"{scratch}/table")
    again = text.save_table(table.select((F.col("id") + 1).alias("id")), f"{scratch}/table", "overwrite")
    assert rows_of(again) == [(1,), (2,), (3,)]
    kept = [n for n in files.child_folders(spark, scratch) if n.startswith("_table.before-")]
    assert rows_of(spark.read.parquet(f"{scratch}/{kept[0]}")) == [(0,), (1,), (2,)] and len(kept) == 1


def test_a_resumed_dense_fit_mends_its_centre_files(spark, scratch):
    points = spark.createDataFrame([([float(i % 7), float(i % 5)],) for i in range(70)], "features array<double>")
    start = [(0, [0.0, 0.0]), (1, [6.0, 4.0])]
    fit = dense_jobs.fit_dense_kmeans(points, start, scratch, max_passes=3)
    text.write_lines(spark.createDataFrame([("stale",)], "c string"), f"{scratch}/current_centres", ["c"], mode="overwrite")
    again = dense_jobs.fit_dense_kmeans(points, start, scratch, max_passes=3)
    assert again.next_center == fit.next_center
    stored = {r.value.split("\t")[0] for r in spark.read.text(f"{scratch}/current_centres").collect()}
    assert stored == {"0", "1"}


def test_many_wide_centres_use_the_same_distance(spark):
    centres = [(i, [float((i * j) % 11) for j in range(64)]) for i in range(60, 0, -1)]
    points = spark.createDataFrame([(i, c) for i, c in centres], "point_id int, features array<double>")
    got = {r.point_id: r.cluster_id for r in dense.assign_euclidean(points, centres).collect()}
    first = {}
    for i, c in sorted(centres):
        first.setdefault(tuple(c), i)
    assert got == {i: first[tuple(c)] for i, c in centres}


@pytest.mark.parametrize("value,good", [
    ('{"a":1}', True), (' {"a":{}} \n', True), ('{"a":1}{"b":2}', False), ('{"a":1} junk }', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}] x }', False), ('{"a":1}} x]}', False), ("[1]", False), ("", False), (None, False)])
def test_only_one_whole_object_is_json(spark, value, good):
    df = spark.createDataFrame([(value,)], "t string").select(parse_object(F.col("t")).isNotNull().alias("ok"))
    assert df.first().ok == good


def test_odd_weights_and_vectors(spark):
    weights = spark.createDataFrame([("a\nb@7", "1"), ("a @8", "2"), ("c@9", "3\n"), ("d@10\n", "4")], "entry string, weight string")
    assert sorted(map(tuple, sparse.parse_term_weights(weights).collect())) == [(7, "a\nb", 1.0), (8, "a ", 2.0)]
    pairs = spark.createDataFrame([("1", "99999999999999999999:1/"), ("2", "3:1.5/3:1/"), ("3", "4:1e999/")], "key string, value string")
    assert [(r.doc_id, r.vector) for r in sparse.import_sparse_vectors(pairs).collect()] == [(2, {3: 2.5})]
    assert {r.key for r in sparse.rejected_vector_text(pairs).collect()} == {"1", "3"}


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        log = spark.sql("select timestamp_ntz'2026-03-01 23:30:00' as answered_at, 'x' as line")
        assert exam.daily_mistakes(log).first().day == datetime.date(2026, 3, 1)
        log = spark.sql("select timestamp'2026-03-02 07:30:00' as answered_at, 'x' as line")
        assert exam.daily_mistakes(log).first().day == datetime.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_fit_started_again_goes_on_from_its_state(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    whole = rows_of(cluster_jobs.fit_cosine_kmeans_job(spark, tables, k=4, seed=7, max_passes=3))
    cluster_jobs.fit_cosine_kmeans_job(spark, tables, scratch, k=4, seed=7, max_passes=1)
    first = IterationHistory(spark, f"{scratch}/centroid_history")
    assert first.iterations() == [0, 1]
    assert rows_of(cluster_jobs.fit_cosine_kmeans_job(spark, tables, scratch, k=4, seed=7, max_passes=3)) == whole

    dense_whole = dense_jobs.fit_dense_kmeans_job(spark, tables, max_passes=4).first()
    dense_jobs.fit_dense_kmeans_job(spark, tables, f"{scratch}/dense", max_passes=2)
    again = dense_jobs.fit_dense_kmeans_job(spark, tables, f"{scratch}/dense", max_passes=4).first()
    assert again.passes == dense_whole.passes and again.center == pytest.approx(dense_whole.center)


def test_latest_topic_by_order_columns(spark):
    rows = spark.createDataFrame([(1, "z", 1), (1, "a", 2), (2, "b", None), (2, "a", 0), (3, "a", 5), (3, "b", 5)],
                                 "id int, topic string, line_no int")
    assert rows_of(exam.question_topics(rows)) == [(1, "z"), (2, "b"), (3, "b")]
    assert rows_of(exam.question_topics(rows, ["line_no"])) == [(1, "a"), (2, "a"), (3, "b")]


def test_tf_idf_of_ready_tokens_equals_that_of_text(spark):
    lines = spark.createDataFrame([(1, "法 学 法"), (2, "法 a"), (3, ""), (4, None)], "doc_id long, value string")
    tokens = lines.withColumn("value", F.concat(F.split("value", " +"), F.array(F.lit(None).cast("string")))).where("doc_id < 3")
    assert rows_of(textops.tf_idf(tokens)) == rows_of(textops.tf_idf(lines))


def test_reports_keep_topics_that_cannot_be_lines(spark, scratch):
    # A made-up bank with one odd topic.
    record = lambda i, topic: '{%QUES%}' + json.dumps({"id": i, "attrs": {"knowledge_point_name": topic}})
    bank = [(0, record(1, "law") + record(2, "odd\ttopic\n"))]
    spark.createDataFrame(bank, "line_no long, line string").write.parquet(f"{scratch}/question_bank.parquet")
    log = [(0, '7\t{"1":{"qid":"2","x":1}}', None)]
    spark.createDataFrame(log, "log_id long, line string, answered_at timestamp").write.parquet(f"{scratch}/answer_log.parquet")
    assert rows_of(exam_jobs.question_topics_job(spark, scratch)) == [(1, "law"), (2, "odd\ttopic\n")]
    assert rows_of(exam_jobs.mistake_report_job(spark, scratch)) == [("1", None, "law"), ("2", 1, "odd\ttopic\n")]
    assert rows_of(exam_jobs.topic_index_job(spark, scratch), ["topic"]) == [("law",), ("odd\ttopic\n",)]
    assert exam_jobs.associate_job(spark, scratch).count() == 2


def test_rows_that_cannot_be_lines_are_stored_aside(spark, scratch):
    rows = spark.createDataFrame([("a", "b"), ("c", "d\te"), (None, "f")], "k string, v string")
    text.write_pairs(rows, f"{scratch}/lines", "k", "v", aside=f"{scratch}/aside")
    assert rows_of(text.read_lines(spark, f"{scratch}/lines")) == [("\tf",), ("a\tb",)]
    assert rows_of(spark.read.parquet(f"{scratch}/aside")) == [("c", "d\te", "v holds a TAB or line break")]


def test_only_one_complete_object_is_an_object(spark):
    texts = {'{"a":1,"a":{"b":[2]}}': True, " {} ": True, '{"a":1': False, '{"a":1}}': False, '{"a":1}]': False, '{},{}': False, "[1]": False, "": False,
             '{"a":1}],[{}': False, "7": False, None: False}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_object(F.col("t"))).collect()
    assert dict(map(tuple, got)) == texts
