"""Exam operators on small hand-made logs and question bank exports."""

import pytest
from pyspark.sql import functions as F

from quizlens.operators import exam
from quizlens.sources import text
from tests.helpers import rows_of

# Answer-log lines made up for the test, some deliberately damaged.
LOG = [
    (1, '901\t{"10":{"qid":"10","kid":"7","answer":"B","is_right":"-1"},"2":{"qid":"2","kid":"7","answer":"C","is_right":"-1"}}'),
    (2, '902\t{"10":{"qid":"10","kid":"7","answer":"A","is_right":"1"}}'),
    (3, '903\t{"99":{"kid":"8","answer":"D","is_right":"-1","qid":"99"}}'),
    (4, '904\t{"5":{"qid": "5","kid":"8","answer":"D","is_right":"-1"}}'),
    (5, '905\t{}'),
    (6, ''),
    (7, '906\t{"7":{"qid":7,"kid":"1"},"8":{"qid":"","kid":"1"},"01":{"qid":"01","kid":"1"},"3":{"qid":"3","ki'),
]

# Question bank export lines made up for the test, some deliberately broken.
BANK = [
    (1, '{%QUES%}{"id":10,"content":"一加一&nbsp;","attrs":{"knowledge_point_name":"数学"}}{%QUES%}{"id":2,"content":"<p>b</p>","attrs":{"knowledge_point_name":"logic"}}'),
    (2, '{%QUES%} {%QUES%}{"id":3,"content":"c","attrs":{"knowledge_point_name":"logic"}}'),
    (3, '{"id":2,"content":"b2","attrs":{"knowledge_point_name":"algebra"}}'),
    (4, '{%QUES%}{"id":4,"content":"d"}'),
    (5, '{%QUES%}{"id":"6","content":"e","attrs":{"knowledge_point_name":"logic"}}'),
    (6, '{%QUES%}{"id":7,"content":'),
    (7, '{%QUES%}{"id":8,"content":null,"attrs":{"knowledge_point_name":null}}'),
    (8, "{%QUES%}{'id':9}{%QUES%}{\"id\":11,\"attrs\":{\"knowledge_point_name\":\"Algebra \"}} trailing"),
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, "log_id bigint, line string")


@pytest.fixture
def pieces(spark):
    return exam.split_question_records(spark.createDataFrame(BANK, "line_no bigint, line string"))


def test_question_ids_follow_the_text_pattern(log):
    got = rows_of(exam.extract_question_ids(log))
    assert got == sorted([(1, "10"), (1, "2"), (2, "10"), (3, "99"), (7, "01"), (7, "3")], key=repr)


def test_count_mistakes_counts_every_occurrence(log):
    counts = exam.count_mistakes(log.select(F.col("line").alias("value")))
    assert rows_of(counts) == sorted([("10", 2), ("2", 1), ("99", 1), ("01", 1), ("3", 1)], key=repr)


def test_split_keeps_unmarked_records_and_drops_blank_pieces(pieces):
    got = rows_of(pieces, ["line_no", "piece_no"])
    assert got == [(1, 0), (1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0), (8, 1)]


def test_reject_reasons(pieces):
    got = rows_of(exam.reject_questions(pieces), ["line_no", "piece_no", "reason"])
    assert got == [(4, 0, "missing_field"), (5, 0, "wrong_type"), (6, 0, "malformed"),
                   (7, 0, "wrong_type"), (8, 0, "malformed"), (8, 1, "malformed")]


def test_topics_and_one_topic_per_question(pieces):
    topics = exam.extract_topics(pieces)
    assert rows_of(topics) == sorted([(10, "数学"), (2, "logic"), (3, "logic"), (2, "algebra")], key=repr)
    assert rows_of(exam.question_topics(topics)) == sorted([(2, "logic"), (3, "logic"), (10, "数学")], key=repr)


def test_content_keeps_every_record(pieces):
    got = rows_of(exam.extract_content(pieces))
    assert got == sorted([(10, "一加一&nbsp;"), (2, "<p>b</p>"), (3, "c"), (2, "b2"), (4, "d")], key=repr)


def test_parse_questions_types_fields(pieces):
    parsed = {(r.line_no, r.piece_no): r for r in exam.parse_questions(pieces).collect()}
    assert (6, 0) not in parsed and (8, 0) not in parsed
    assert parsed[(5, 0)].id is None and parsed[(5, 0)].content == "e"
    assert parsed[(7, 0)].content is None and parsed[(7, 0)].topic is None


def test_report_association_and_index(log, pieces):
    counts = exam.count_mistakes(log.select(F.col("line").alias("value")))
    topics = exam.question_topics(exam.extract_topics(pieces))
    report = exam.mistake_report(counts, topics)
    assert rows_of(report) == sorted([("10", 2, "数学"), ("2", 1, "logic"), ("3", 1, "logic"),
                                      ("99", 1, None), ("01", 1, None)], key=repr)
    joined = rows_of(exam.report_joined(report))
    assoc = exam.associate(exam.count_pairs(counts), exam.topic_pairs(topics))
    assert joined == rows_of(assoc, ["key", "joined"])
    assert ("10", "2:数学:") in joined and ("99", "1:") in joined
    index = rows_of(exam.topic_index(topics), ["topic", "joined"])
    assert index == [("logic", "2@3@"), ("数学", "10@")]
    totals = rows_of(exam.topic_mistake_totals(report))
    assert totals == [("logic", 2, 2), ("数学", 1, 2)]


def test_read_pairs_rules(spark):
    lines = spark.createDataFrame([("a\tx",), ("a\tx\t",), ("\ty",), ("b\t",), ("c\tx\ty",), ("d",)], "value string")
    pairs = text.split_pairs(lines)
    assert rows_of(pairs) == sorted([("a", "x"), ("a", "x"), ("", "y")], key=repr)
    assoc = exam.associate(pairs)
    assert rows_of(assoc, ["key", "joined"]) == sorted([("a", "x:x:"), ("", "y:")], key=repr)


def test_write_pairs_refuses_breaks_and_existing_folders(spark, scratch):
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    text.write_pairs(good, f"{scratch}/ok", "k", "v")
    assert sorted(r.value for r in text.read_lines(spark, f"{scratch}/ok").collect()) == ["a\t1", "b\t2"]
    with pytest.raises(FileExistsError):
        text.write_pairs(good, f"{scratch}/ok", "k", "v")
    text.write_pairs(good, f"{scratch}/ok", "k", "v", mode="overwrite")
    bad = spark.createDataFrame([("a\tb", 1)], "k string, v bigint")
    with pytest.raises(Exception):
        text.write_pairs(bad, f"{scratch}/bad", "k", "v")
    from quizlens.sources import files
    assert not files.exists(spark, f"{scratch}/bad")


def test_daily_mistakes_use_utc_days_in_any_session_zone(spark):
    log = spark.createDataFrame(
        [(1, '1\t{"1":{"qid":"5"},"2":{"qid":"6"}}', "2026-03-01 23:30:00"),
         (2, '2\t{"1":{"qid":"5"}}', "2026-03-02 00:30:00"), (3, '3\t{}', None)],
        "log_id bigint, line string, at string").select("log_id", "line", F.to_timestamp("at").alias("answered_at"))
    stored = log.collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = spark.createDataFrame(stored, log.schema)
        got = rows_of(exam.daily_mistakes(shifted))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    import datetime
    assert got == sorted([(datetime.date(2026, 3, 1), 1, 2), (datetime.date(2026, 3, 2), 1, 1), (None, 1, 0)], key=repr)
