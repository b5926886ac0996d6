"""Exam jobs against a plain Python reading of the same tables."""

import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from quizlens.plans import exam_jobs
from tests.helpers import rows_of

CONTROL = "".join(chr(i) for i in range(33))


def python_counts(sf_dir):
    counts = Counter()
    for (line,) in duckdb.sql(f"select line from '{sf_dir}/answer_log.parquet'").fetchall():
        for m in re.findall(r'"qid":"[^,]*', line):
            s = m.replace('"', "").strip(CONTROL)
            qid = (s.split(":")[1] if ":" in s else "").rstrip("}")
            if qid:
                counts[qid] += 1
    return counts


def _kind(obj, path):
    for part in path:
        if not isinstance(obj, dict) or part not in obj:
            return "missing_field", None
        obj = obj[part]
    return "ok", obj


def python_pieces(sf_dir, required):
    """(line_no, piece_no, record, reason, values) for every piece of the bank."""
    out = []
    rows = duckdb.sql(f"select line_no, line from '{sf_dir}/question_bank.parquet'").fetchall()
    for line_no, line in rows:
        kept = [p for p in line.split("{%QUES%}") if any(ord(c) > 32 for c in p)]
        for piece_no, piece in enumerate(kept):
            try:
                obj = json.loads(piece)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                out.append((line_no, piece_no, piece, "malformed", None))
                continue
            reason, values = None, {}
            for name, path, check in required:
                state, value = _kind(obj, path)
                if state == "ok" and not check(value):
                    state = "wrong_type"
                if state != "ok":
                    reason = state
                    break
                values[name] = value
            out.append((line_no, piece_no, piece, reason, values))
    return out


def is_int(v):
    return type(v) is int and -2**31 <= v < 2**31


TOPIC_FIELDS = [("id", ["id"], is_int), ("topic", ["attrs", "knowledge_point_name"], lambda v: type(v) is str)]
CONTENT_FIELDS = [("id", ["id"], is_int), ("content", ["content"], lambda v: type(v) is str)]


def python_topics(sf_dir):
    topics = defaultdict(list)
    for _, _, _, reason, values in python_pieces(sf_dir, TOPIC_FIELDS):
        if reason is None:
            topics[values["id"]].append(values["topic"])
    return {i: max(ts) for i, ts in topics.items()}


@pytest.fixture(params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_counts_topics_and_report(spark, sf_dir):
    counts, topics = python_counts(sf_dir), python_topics(sf_dir)
    assert dict(rows_of(exam_jobs.count_mistakes_job(spark, sf_dir))) == dict(counts)
    assert dict(rows_of(exam_jobs.question_topics_job(spark, sf_dir))) == topics
    report = {q: (m, t) for q, m, t in rows_of(exam_jobs.mistake_report_job(spark, sf_dir))}
    by_text = {str(i): t for i, t in topics.items()}
    keys = set(counts) | set(by_text)
    assert report == {k: (counts.get(k), by_text.get(k)) for k in keys}


def test_rejects_and_content(spark, sf_dir):
    want = sorted(((ln, pn, rec, r) for ln, pn, rec, r, _ in python_pieces(sf_dir, TOPIC_FIELDS) if r), key=repr)
    assert rows_of(exam_jobs.reject_questions_job(spark, sf_dir)) == want
    content = sorted(((v["id"], v["content"]) for _, _, _, r, v in python_pieces(sf_dir, CONTENT_FIELDS) if r is None),
                     key=repr)
    assert rows_of(exam_jobs.question_content_job(spark, sf_dir)) == content


def test_topic_index_and_totals(spark, sf_dir):
    counts, topics = python_counts(sf_dir), python_topics(sf_dir)
    members = defaultdict(list)
    for i, t in topics.items():
        members[t].append(str(i))
    index = {t: "".join(q + "@" for q in sorted(qs)) for t, qs in members.items()}
    assert {t: j for t, _, j in rows_of(exam_jobs.topic_index_job(spark, sf_dir))} == index
    totals = defaultdict(lambda: [0, 0])
    for i, t in topics.items():
        if str(i) in counts:
            totals[t][0] += 1
            totals[t][1] += counts[str(i)]
    got = {t: [q, m] for t, q, m in rows_of(exam_jobs.topic_mistake_totals_job(spark, sf_dir))}
    assert got == dict(totals)


def test_associate_and_upsert(spark, sf_dir):
    counts, topics = python_counts(sf_dir), python_topics(sf_dir)
    values = defaultdict(list)
    for q, n in counts.items():
        values[q].append(str(n))
    for i, t in topics.items():
        values[str(i)].append(t)
    joined = {k: "".join(v + ":" for v in sorted(vs)) for k, vs in values.items()}
    assert {k: j for k, _, j in rows_of(exam_jobs.associate_job(spark, sf_dir))} == joined
    cells = rows_of(exam_jobs.upsert_mistake_cells_job(spark, sf_dir))
    assert {k: v for k, f, q, v in cells} == joined
    assert {(f, q) for _, f, q, _ in cells} == {("mistakes", "count")}
