"""Cosine k-means jobs against a plain Python run of the same rules."""

import hashlib
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import duckdb

from quizlens.operators.cosine import assign_cosine
from quizlens.operators.sparse import vector_norms
from quizlens.plans import cluster_jobs
from tests.helpers import rows_of

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _vectors(sf_dir):
    dictionary = dict(duckdb.sql(f"select term, term_id from '{sf_dir}/dictionary.parquet'").fetchall())
    vectors = defaultdict(lambda: defaultdict(float))
    candidates = set()
    for entry, weight in duckdb.sql(f"select entry, weight from '{sf_dir}/term_weights.parquet'").fetchall():
        if "@" not in entry:
            continue
        term, doc = entry.rsplit("@", 1)
        w = weight.strip(" ")
        if not term or not re.fullmatch(r"[+-]?[0-9]+", doc) or not DECIMAL.fullmatch(w) or not math.isfinite(float(w)):
            continue
        candidates.add(int(doc))
        if term in dictionary:
            vectors[int(doc)][dictionary[term]] += float(w)
    return vectors, candidates


def _assign(vectors, centroids):
    cnorm = {c: math.sqrt(sum(w * w for w in v.values())) for c, v in centroids.items()}
    labels = {}
    for d, v in vectors.items():
        norm = math.sqrt(sum(w * w for w in v.values()))
        best = (0.0, 0)
        found = False
        for c in sorted(centroids):
            dot = sum(w * centroids[c].get(t, 0.0) for t, w in v.items())
            if norm == 0 or cnorm[c] == 0:
                continue
            sim = dot / (norm * cnorm[c])
            if sim > 0 and (not found or sim > best[0]):
                best, found = (sim, c), True
        labels[d] = best[1] if found else 0
    return labels


def _update(vectors, labels):
    sums = defaultdict(lambda: defaultdict(float))
    members = defaultdict(int)
    for d, c in labels.items():
        members[c] += 1
        for t, w in vectors[d].items():
            sums[c][t] += w
    out = {}
    for c, terms in sums.items():
        kept = {}
        for t, s in terms.items():
            m = s / members[c]
            if m > 1e-5:
                kept[t] = float(Decimal(repr(m)).quantize(Decimal("1e-8"), ROUND_HALF_EVEN))
        if kept:
            out[c] = kept
    return out


def test_cluster_documents_matches_python(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    vectors, candidates = _vectors(sf_dir)
    seeds = sorted(candidates, key=lambda d: (hashlib.md5(f"42:{d}".encode()).hexdigest(), d))[:20]
    seeds = sorted(d for d in seeds if d in vectors)
    current = {i: dict(vectors[d]) for i, d in enumerate(seeds)}
    previous, passes = None, 0
    while True:
        new = _update(vectors, _assign(vectors, current))
        passes += 1
        previous, current = current, new
        if passes >= 6 or (passes >= 2 and previous == current):
            break
    want = _assign(vectors, current)

    fit = cluster_jobs.fit_cosine_kmeans_job(spark, sf_dir)
    assert {r.passes for r in fit.collect()} == {passes}
    got_centroids = {(c, t): w for c, t, w, _ in rows_of(fit)}
    want_centroids = {(c, t): w for c, v in current.items() for t, w in v.items()}
    assert got_centroids.keys() == want_centroids.keys()
    assert all(abs(got_centroids[k] - want_centroids[k]) <= 2e-8 for k in want_centroids)
    got = dict(rows_of(cluster_jobs.cluster_documents_job(spark, sf_dir)))
    assert got == want


def _fit_python(vectors, seeds, max_passes=6):
    current = {i: dict(vectors[d]) for i, d in enumerate(seeds)}
    previous, passes = None, 0
    while True:
        new = _update(vectors, _assign(vectors, current))
        passes += 1
        previous, current = current, new
        if passes >= max_passes or (passes >= 2 and previous == current):
            return current, passes


def test_cluster_texts_matches_python(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    tokens = defaultdict(list)
    for doc, value in duckdb.sql(f"select doc_id, value from '{sf_dir}/text_lines.parquet'").fetchall():
        tokens[doc].extend(re.findall(r"[^ \t\n\r\f]+", value))
    docs = {d: t for d, t in tokens.items() if t}
    df = defaultdict(int)
    for t in docs.values():
        for term in set(t):
            df[term] += 1
    ids = {term: i for i, term in enumerate(sorted(df, key=lambda s: s.encode("utf-8")))}
    n = len(docs)
    vectors = {}
    for d, t in docs.items():
        counts = defaultdict(int)
        for term in t:
            counts[term] += 1
        vectors[d] = {ids[term]: c / len(t) * math.log(n / df[term]) for term, c in counts.items()}
    seeds = sorted(docs, key=lambda d: (hashlib.md5(f"42:{d}".encode()).hexdigest(), d))[:20]
    current, _ = _fit_python(vectors, sorted(seeds))
    want = _assign(vectors, current)
    got = dict(rows_of(cluster_jobs.cluster_texts_job(spark, sf_dir)))
    assert got == want


def test_assign_term_vectors_matches_python(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    centroids = defaultdict(lambda: defaultdict(float))
    for cid, vector in duckdb.sql(f"select cluster_id, vector from '{sf_dir}/term_centroids.parquet'").fetchall():
        for piece in filter(None, vector.split("/")):
            if ":" in piece:
                term, w = piece.rsplit(":", 1)
                if DECIMAL.fullmatch(w):
                    centroids[cid][term] += float(w)
    lines, ids = {}, {}
    entry = re.compile(r'"([^"]*)":"?([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"?')
    for line_id, line in duckdb.sql(f"select line_id, line from '{sf_dir}/term_vectors.parquet'").fetchall():
        if "\t" not in line:
            continue
        head, rest = line.split("\t", 1)
        if not re.fullmatch(r"[+-]?[0-9]+", head) or not -2**31 <= int(head) < 2**31:
            continue
        vec = defaultdict(float)
        for term, w in entry.findall(rest):
            vec[term] += float(w)
        lines[line_id], ids[line_id] = dict(vec), int(head)
    want = _assign(lines, {c: dict(v) for c, v in centroids.items()})
    got = {line_id: (i, c) for line_id, i, c in rows_of(cluster_jobs.assign_term_vectors_job(spark, sf_dir))}
    assert got == {line_id: (ids[line_id], c) for line_id, c in want.items()}


def test_many_clusters_match_python(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    vectors, _ = _vectors(sf_dir)
    centroids = {i: dict(vectors[d]) for i, d in enumerate(sorted(vectors)[::2])}

    def long(rows, name):
        return spark.createDataFrame([(i, t, w) for i, v in rows.items() for t, w in v.items()], f"{name}, term_id long, weight double")

    docs = long(vectors, "doc_id long")
    got = assign_cosine(docs, vector_norms(docs), long(centroids, "cluster_id int"))
    assert len(centroids) > 50
    assert dict(rows_of(got)) == _assign(vectors, centroids)
