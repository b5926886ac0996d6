"""Question edits, answer choices, accounts and the batch run, on small rows made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from quizlens.functions import json as J
from quizlens.operators import dense, exam, text
from quizlens.operators.cosine import nearest_centroids
from quizlens.operators.sparse import vector_norms
from quizlens.operators.text import tf_idf
from quizlens.plans import exam_batch
from quizlens.plans.cluster_jobs import cluster_keywords, cluster_texts, cluster_topic_profile
from tests.helpers import rows_of, same_rows

M = "{%QUES%}"
BANK = [
    (2, M + '{"id":1,"content":"new <b>ab</b>&nbsp;中文","attrs":{"knowledge_point_name":"sums"}}' + M + "broken"),
    (1, M + '{"id":1,"content":"old","answer":"A","attrs":{"knowledge_point_name":"tables"}}'
        + M + '{"id":2,"content":"ab ab c","answer":"B","attrs":{"knowledge_point_name":"a\\tb"}}'),
    (3, M + '{"id":1,"content":"new <b>ab</b>&nbsp;中文"}' + M + '{"id":"3","content":"text id"}'),
]
LOG = [
    ('u1\t{"1":{"qid":"1","answer":"A"},"2":{"qid":"2","answer":"B"},"3":{"qid":"2","answer":"C"}}',),
    ('u1\t{"1":{"qid":"2","answer":"B"},"2":{"qid":"9","answer":""},"3":{"qid":"1","ans',),
    ('{"1":{"qid":2,"answer":"B"},"2":{"qid":"","answer":"B"},"3":{"qid":"2","answer":5}}',),
]


@pytest.fixture
def pieces(spark):
    return exam.split_question_records(spark.createDataFrame(BANK, "line_no long, line string"))


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, "line string")


def test_latest_record_is_taken_whole(pieces):
    current = exam.current_questions(exam.parse_questions(pieces))
    assert rows_of(current, ["id", "answer", "topic", "records"]) == [(1, None, None, 3), (2, "B", "a\tb", 1)]


def test_topic_history_skips_rejected_records(pieces):
    history = exam.topic_history(exam.extract_topics(pieces, ("line_no", "piece_no")))
    assert rows_of(history) == [
        (1, 0, 1, 0, "tables", None), (1, 1, 2, 0, "sums", "tables"), (2, 0, 1, 1, "a\tb", None)]


def test_term_lists_and_weights(pieces):
    lists = exam.question_term_lists(exam.current_questions(exam.parse_questions(pieces)))
    assert rows_of(lists) == [(1, ("new", "ab", "中", "文")), (2, ("ab", "ab", "c"))]
    weights = rows_of(tf_idf(lists, "terms", "id"))
    rare = math.log(2)
    assert same_rows(weights, sorted([
        (1, "new", rare / 4), (1, "ab", 0.0), (1, "中", rare / 4), (1, "文", rare / 4),
        (2, "ab", 0.0), (2, "c", rare / 3)], key=repr))


def test_accounts_and_topics(log, pieces):
    weak = exam.account_weak_topics(log, exam.topics_by_qid(exam.extract_topics(pieces)))
    assert rows_of(weak) == sorted([("u1", "tables", 2, 1), ("u1", "a\tb", 3, 1), ("u1", None, 1, 1)], key=repr)


def test_answer_choices(log, pieces):
    report = exam.answer_choice_report(exam.chosen_answers(log), exam.current_questions(exam.parse_questions(pieces)))
    assert rows_of(report) == sorted([
        ("1", "A", 1, 1.0, None), ("2", "B", 3, 0.75, True), ("2", "C", 1, 0.25, False), ("9", "", 1, 1.0, None)], key=repr)


def test_batch_run_goes_on_after_a_stop(spark, log, scratch, monkeypatch):
    log.write.text(f"{scratch}/log")
    spark.createDataFrame(BANK, "line_no long, line string").select("line").write.text(f"{scratch}/bank")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(exam, "topic_index", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            exam_batch.run_exam_batch(spark, f"{scratch}/log", f"{scratch}/bank", f"{scratch}/out")
    # What the stopped run completed isn't made again.
    with monkeypatch.context() as patched:
        patched.setattr(exam, "count_mistakes", stop)
        runs = [rows_of(exam_batch.run_exam_batch(spark, f"{scratch}/log", f"{scratch}/bank", f"{scratch}/out")) for _ in "ab"]
    assert runs[0] == runs[1] == [
        ("associate", 3), ("count_mistakes", 3), ("question_content", 4), ("question_topics", 2), ("topic_index", 2)]


def test_similarity_keywords_and_profile(spark):
    long = spark.createDataFrame([(1, 0, 3.0), (1, 1, 4.0), (2, 2, 1.0)], "doc_id long, term_id long, weight double")
    centroids = spark.createDataFrame([(0, 0, 1.0), (1, 1, 2.0), (1, 0, 2.0)], "cluster_id int, term_id long, weight double")
    nearest = rows_of(nearest_centroids(long, vector_norms(long), centroids))
    assert same_rows(nearest, [(1, 1, 14 / (5 * math.sqrt(8))), (2, 0, 0.0)])
    terms = spark.createDataFrame([("b", 0), ("a", 1), ("c", 1)], "term string, term_id long")
    assert rows_of(cluster_keywords(centroids, terms, 1)) == [(0, 1, "b", 1.0), (1, 1, "a", 2.0)]
    labels = spark.createDataFrame([(1, 7, 0), (2, 7, 0), (3, 8, 0), (4, 7, 1)], "line_id long, id int, cluster_id int")
    topics = spark.createDataFrame([(7, "sums")], "id int, topic string")
    assert rows_of(cluster_topic_profile(labels, topics)) == sorted(
        [(0, "sums", 1, 0.5), (0, None, 1, 0.5), (1, "sums", 1, 1.0)], key=repr)


def test_repeated_centres_are_one_and_conflicting_ones_fail(spark):
    lines = spark.createDataFrame([("5\t1 2",), ("5 1.0 2",), ("6\t1 2",)], "line string")
    assert rows_of(dense.read_dense_centroids(lines)) == [(5, (1.0, 2.0)), (6, (1.0, 2.0))]
    with pytest.raises(ValueError, match="different coordinates"):
        dense.read_dense_centroids(lines.union(spark.createDataFrame([("6\t1 3",)], "line string"))).collect()


def test_conditions_on_fields_dont_parse_records_again(spark, pieces, capsys):
    def parsed(df):
        df.explain()
        return capsys.readouterr().out.count("parseJson")

    once = parsed(pieces.select(J.parse_object(F.col("record")).alias("v")))
    checked = exam.check_questions(pieces, ("id", "topic")).where("reason is null and id is not null")
    assert once and parsed(checked) == once
    assert parsed(exam.parse_questions(pieces).where("id is not null")) == once


def test_whole_documents_are_counted_without_grouping_terms(spark, capsys):
    rows = [(1, ["b", "a", "b", None, "c", "b"]), (2, []), (3, None), (4, [None]), (5, ["中"]), (6, ["a", "a"])]
    docs = spark.createDataFrame(rows, "id int, terms array<string>")
    counted = text.whole_term_counts(docs, "terms", "id")
    assert rows_of(counted) == rows_of(text.term_counts(docs, "terms", "id").select(counted.columns)) and counted.count() == 5
    counted.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_questions_are_clustered_from_whole_term_lists(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, [f"t{i % 3}", "a", f"u{i}"]) for i in range(12)], "doc_id int, value array<string>")
    want = rows_of(cluster_texts(spark, docs, f"{scratch}/grouped", k=2))
    monkeypatch.setattr(text, "term_counts", None)
    assert rows_of(cluster_texts(spark, docs, f"{scratch}/whole", k=2, whole=True)) == want
