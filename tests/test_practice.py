"""Jobs about practice accounts, searches and seeds against plain Python runs over the same tables."""

import json
import math
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quizlens.operators import as_of, dense, neighbours, practice, search, seeding, term_vectors
from quizlens.plans import cluster_jobs, dense_jobs
from quizlens.streaming import practice as streams
from tests.test_exam_bruteforce import CONTROL

TABLES = ["sf0.01", "odd"]


def read(sf_dir, name):
    return pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


def ids_of(line):
    for m in re.findall(r'"qid":"[^,]*', line):
        s = m.replace('"', "").strip(CONTROL)
        if qid := (s.split(":")[1] if ":" in s else "").rstrip("}"):
            yield qid


def missed(sf_dir):
    """(log row, account, qid) for every mistake of an account."""
    return [(r, r["line"].split("\t")[0], q) for r in read(sf_dir, "answer_log") if "\t" in r["line"] for q in ids_of(r["line"])]


def test_last_version_of_a_key_that_fills_all_tasks(spark):
    events = spark.createDataFrame([(i % 50 * 10, "hot", i) for i in range(2000)] + [(5, None, -1), (None, "hot", -2), (5, "none", -3)],
                                   "at long, name string, `event id` long")
    edits = [(n * 25, "hot", 1, f"v{n}") for n in range(1, 12)] + [(50, "hot", 2, "later line"), (50, "hot", 0, "earlier line")]
    versions = spark.createDataFrame(edits, "at long, name string, line int, value string")
    got = {r["event id"]: r["value"] for r in as_of.last_version(events, versions, "name", "at", "value", ("line",)).collect()}
    for i in range(2000):
        then = [e for e in edits if e[0] <= i % 50 * 10]
        assert got[i] == (max(then, key=lambda e: (e[0], e[2]))[3] if then else None)
    assert got[-1] is got[-2] is got[-3] is None and len(got) == 2003


def test_a_pause_of_exactly_the_limit_parts_nothing(spark):
    start = datetime(2026, 1, 1)
    times = [start + timedelta(minutes=m) for m in (90, 0, 30, 60)] + [start + timedelta(minutes=120, microseconds=1)]
    # Made-up answer lines.
    log = spark.createDataFrame([('1\t{"1":{"qid":"5"}}', t) for t in times] + [("no account", start), ("1\t{}", None)], "line string, answered_at timestamp")
    got = practice.practice_sessions(log).orderBy("started_at").collect()
    assert [(r.sheets, r.mistakes) for r in got] == [(4, 4), (1, 1)]


def test_sketches_of_repeated_lines_change_nothing(spark):
    # Made-up answer lines of 60,000 accounts.
    log = spark.range(60_000).select(F.concat("id", F.lit('\t{"1":{"qid":"5","x":1}}')).alias("line"), F.lit(datetime(2026, 1, 1)).alias("answered_at"))
    once = practice.daily_account_sketches(log)
    both = once.unionByName(practice.daily_account_sketches(log.where("line < '3'")))
    [a], [b] = (practice.accounts_by_question(s, F.lit("x")).collect() for s in (once, both))
    assert a == b and abs(a.accounts - 60_000) < 1_200


def test_search_counts_overlapping_phrases(spark, scratch):
    lists = spark.createDataFrame([(1, ["a", "a", "a", "b"]), (2, ["a", "b", "a"]), (3, [])], "id int, terms array<string>")
    search.build_index(lists, scratch)
    phrases = spark.createDataFrame([("aa", ["a", "a"]), ("ba", ["b", "a"]), ("none", []), ("c", ["c"])], "phrase string, terms array<string>")
    assert [tuple(r)[:3] for r in search.search(spark, scratch, phrases).orderBy("phrase").collect()] == [("aa", 1, 1), ("ba", 1, 2)]


@pytest.mark.parametrize("sf", TABLES)
def test_similar_questions(spark, data_root, sf):
    entries = term_vectors.import_term_vectors(spark.read.parquet(f"{data_root}/{sf}/term_vectors.parquet"))
    summed = entries.groupBy("id", "term").agg(F.sum("weight").alias("w")).collect()
    ids, terms = ({x: n for n, x in enumerate(sorted({r[c] for r in summed}))} for c in ("id", "term"))
    vectors = np.zeros((len(ids), len(terms)))
    for r in summed:
        vectors[ids[r.id], terms[r.term]] = r.w
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    found = defaultdict(list)
    for r in cluster_jobs.similar_questions_job(spark, f"{data_root}/{sf}").collect():
        assert abs(cosines[ids[r.id], ids[r.similar_id]] - r.similarity) < 1e-9
        found[r.id].append((-r.similarity, r.similar_id, r["rank"]))
    hits = true = 0
    for i, n in ids.items():
        best = np.sort(cosines[n])[::-1][:5]
        best = best[best > 0]
        assert [r for _, _, r in sorted(found[i])] == list(range(1, len(found[i]) + 1)) and len(found[i]) <= 5
        true += len(best)
        hits += sum(-s >= best[-1] * (1 - 1e-9) for s, _, _ in found[i])
    assert hits >= 0.95 * true


def found_ids(pairs):
    return [i for i, _ in pairs]


def test_copies_are_each_others_neighbours(spark):
    same = [(i, "a", 1.0) for i in range(3000)]
    few = [(9001, "b", 1.0), (9001, "a", 1.0), (9002, "b", 2.0), (9003, "zero", 0.0), (9004, "alone", 1.0)]
    vectors = neighbours.term_vectors(spark.createDataFrame(same + few, "id int, term string, weight double"))
    found = defaultdict(list)
    for r in neighbours.most_similar(vectors).orderBy("id", "rank").collect():
        found[r.id].append((r.similar_id, round(r.similarity, 6)))
    assert found[0] == [(i, 1.0) for i in range(1, 6)] and found[2999] == [(i, 1.0) for i in range(5)]
    assert found[9001] == [(i, 0.707107) for i in found_ids(found[9001])] and len(found[9001]) == 5
    assert found[9002] == [(9001, 0.707107)] and 9003 not in found and 9004 not in found


def rows_shuffled(plan):
    """Rows written by all shuffles of an executed plan."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return rows_shuffled(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return rows_shuffled(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    return (written.get().value() if written.isDefined() else 0) + sum(rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


def test_vectors_are_not_sent_to_every_list_searched(spark):
    # Made-up vectors without any groups among them, so that most lists must be searched.
    draw = np.random.default_rng(1)
    rows = [(i, f"t{t}", float(w)) for i in range(6000) for t, w in zip(draw.choice(40, 8, replace=False), draw.random(8) + 0.1)]
    vectors = neighbours.term_vectors(spark.createDataFrame(rows, "id int, term string, weight double")).localCheckpoint()
    similar = neighbours.most_similar(vectors)
    assert len(similar.collect()) == 5 * 6000
    assert rows_shuffled(similar._jdf.queryExecution().executedPlan()) < 50 * 6000


@pytest.mark.parametrize("sf", TABLES)
def test_seeds_fit_as_well_as_the_given_ones(spark, data_root, scratch, sf):
    lines, start, _ = dense_jobs._inputs(spark, f"{data_root}/{sf}")
    points = dense.read_dense_points(lines, len(start[0][1]))
    seeds = dense.collect_centres(dense_jobs.seed_by_distance_job(spark, f"{data_root}/{sf}"))
    assert [i for i, _ in seeds] == list(range(len(start))) and len({tuple(c) for _, c in seeds}) == len(start)
    cost = lambda centres, name: dense.cluster_cost(points, dense_jobs.fit_dense_kmeans(points, centres, f"{scratch}/{name}").center).first()["cost"]
    assert cost(seeds, "own") <= 1.02 * cost(start, "given")


def test_seeds_do_not_depend_on_the_order_of_points(spark):
    rows = [(i, [float(i % 7), float(i % 3)]) for i in range(500)]
    kind = "point_id long, features array<double>"
    a, b = (seeding.seed_by_distance(spark.createDataFrame(r, kind), 5) for r in (rows, rows[::-1]))
    assert np.allclose([c for _, c in a], [c for _, c in b], rtol=1e-9)
    assert len(seeding.seed_by_distance(spark.createDataFrame(rows, kind), 21)) == 21
    for few in (rows[:0], rows[:1] * 9):
        with pytest.raises(ValueError, match="different points"):
            seeding.seed_by_distance(spark.createDataFrame(few, kind), 2)


def _landed(spark, log, folder, parts):
    """log as files in the order of log_id, as lines that arrive over time."""
    size = -(-(log.agg(F.max("log_id")).first()[0] + 1) // parts)
    for n in range(parts):
        log.where(F.floor(F.col("log_id") / size) == n).coalesce(1).write.mode("append").parquet(folder)


def plain_alerts(rows):
    kept, alerts = defaultdict(list), []
    for r in sorted(rows, key=lambda r: r["log_id"]):
        if "\t" in r["line"] and r["answered_at"]:
            for qid in set(ids_of(r["line"])):
                key, at = (r["line"].split("\t")[0], qid), r["answered_at"]
                if any(max(a, b, at) - min(a, b, at) <= timedelta(days=7) for a, b in combinations(kept[key], 2)):
                    alerts.append((*key, r["log_id"]))
                    kept[key] = []
                else:
                    kept[key].append(at)
    return sorted(alerts)


def test_one_call_finds_the_repeated_mistakes_of_many_accounts():
    misses = [(f"{account:05}", "1", line, line * 1000, None) for account in range(5000) for line in range(1, 4)]
    columns = [pa.array(c) for c in zip(*misses)]
    table = pa.table([*columns[:4], columns[4].cast(pa.bool_())], ["account", "qid", "log_id", "at", "alert"])
    # Record batches of 7 rows end within accounts.
    found = pa.Table.from_batches(streams._third_misses(iter(table.to_batches(7)))).to_pylist()
    assert [(r["account"], r["log_id"]) for r in found if r["alert"]] == [(f"{account:05}", 3) for account in range(5000)]


def as_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
