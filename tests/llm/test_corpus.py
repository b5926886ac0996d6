"""Operators on whole collections: near duplicates, mixing, sharding, toxicity and the pipeline."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quizlens.config import run_folder
from quizlens.llm import components, jobs, mixing, near_duplicates, sharding, toxicity
from tests.llm.rows import docs_of, read

TABLES = ["sf0.001", "odd"]


def plain_simhash(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("sf", TABLES)
def test_near_duplicates_equal_all_pairs(spark, data_root, sf):
    docs = read(data_root, sf, "documents")
    prints = {}
    for d in docs:
        prints.setdefault(plain_simhash(d["text"]), []).append(d["doc_id"])
    links = [(a, b) for a in prints for b in prints if a <= b and (a ^ b).bit_count() <= 3]
    group = plain_components(links)
    least = defaultdict(list)
    for p, ids in prints.items():
        least[group[p]] += ids
    want = sorted((i, f"{p:016x}", min(least[group[p]])) for p, ids in prints.items() for i in ids)
    assert sorted(map(tuple, jobs.near_duplicates_job(spark, f"{data_root}/{sf}").collect())) == want


def test_linked_fingerprints_find_every_pair_within_three_bits(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        for n in (1, 2, 3, 4):
            w = v
            for b in draw.sample(range(64), n):
                w ^= 1 << b
            values.append(w)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in [*signed, *list(signed)[:5]]], "bits long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    got = near_duplicates.linked_fingerprints(df).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 300)]
    links += [(draw.randrange(400, 460), draw.randrange(400, 460)) for _ in range(45)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    want = {k: v for k, v in plain_components([x for x in links if x[0] != x[1]]).items()}
    assert len(found) == len(want) and {r.node: r.root for r in found} == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(3, text), (2, text.upper()), (9, text + " "), (5, "other words here"), (5, "quite another text of its own"), (6, None),
            (7, ""), (None, "no id at all"), (None, "no id at all"), (8, "other words here")]
    docs = docs_of(spark, rows).withColumn("bits", F.lit("x")).withColumn("row", F.lit(1))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == [
        (-1, "no id at all"), (2, text.upper()), (5, "other words here"), (5, "quite another text of its own"), (6, "")]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sf", [*TABLES, "sf0.01"])
def test_mix_meets_its_targets(spark, data_root, sf):
    size, by_source = {}, Counter()
    for d in read(data_root, sf, "documents"):
        size[d["doc_id"]] = len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))
        by_source[d["source"]] += size[d["doc_id"]]
    rows = jobs.mix_sources_job(spark, f"{data_root}/{sf}").collect()
    assert {r.doc_id: r["size"] for r in rows} == size and len(rows) == len(size)
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
        target[r.source_size, r.target] = r.target
    assert sorted(by_source.values()) == sorted(s for s, _ in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for key, words in taken.items():
        assert abs(words - target[key]) <= 2 * mixing.BLOCK_WORDS
    again = jobs.mix_sources_job(spark, f"{data_root}/{sf}").collect()
    assert sorted(again) == sorted(rows)


def test_targets_reshare_what_full_sources_leave():
    assert mixing.share_targets([10, 1000, 1000], [1, 1, 2], 2010) == [30, 660, 1320]
    assert mixing.share_targets([0, 0], [1, 2], 0) == [0, 0]
    assert mixing.share_targets([100], [1], 1000) == [300]


def test_shard_draws_add_up_and_permutations_are_whole():
    slots = [7, 0, 500, 93]
    drawn = [mixing.draw_shard(slots, s, 6, 100, 1) for s in range(6)]
    assert [sum(c[i] for c, _ in drawn) for i in range(4)] == slots
    assert all(sum(c) == 100 for c, _ in drawn)
    assert [b[2] for _, b in drawn] == [sum(c[2] for c, _ in drawn[:s]) for s in range(6)]
    for n in (1, 2, 3, 17, 64, 1000):
        assert sorted(mixing.permuted(mixing.np.arange(n), n, "key", n)) == list(range(n))


def test_mixed_texts_are_stretches_of_their_documents(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(5 + 7 * i)), "ab"[i % 2]) for i in range(12)] + [(50, None), (51, " "), (None, "x  y", None)]
    docs = docs_of(spark, rows).withColumn("Slot", F.lit("clash"))
    mixed = mixing.mix_documents(docs, block_words=10, slots_per_shard=4).collect()
    text = {r[0]: r[1] for r in rows}
    assert mixed and all(r.text in text[r.doc_id] and r.n_chars == len(r.text) for r in mixed)
    words = Counter()
    for r in mixed:
        words[r.shard, r.slot] += len(r.text.split())
    assert max(words.values()) <= 10
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_words_taken_are_those_of_the_mixed_texts(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(i, f"s{i % 3}", " ".join(f"{i}-{j}" for j in range(i % 40))) for i in range(200)],
                                 "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixes, stretches = [], mixing.mix_stretches
    monkeypatch.setattr(mixing, "mix_stretches", lambda *a: mixes.append(stretches(*a)) or mixes[-1])
    taken = {r.doc_id: r.taken for r in jobs.mix_sources_job(spark, str(tmp_path)).collect() if r.taken}
    words = Counter(int(w.split("-")[0]) for r in mixes[0].collect() for w in r.text.split())
    assert taken and taken == words


@pytest.mark.parametrize("sf", TABLES)
def test_shards_hold_every_document_once(spark, data_root, sf):
    want = sorted((d["doc_id"], len((d["text"] or "").encode()) + 8, zlib.crc32((d["text"] or "").encode()))
                  for d in read(data_root, sf, "documents"))
    rows = jobs.shard_documents_job(spark, f"{data_root}/{sf}").collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_over_many_buckets_are_shuffled_and_repeat(spark):
    docs = docs_of(spark, [(i, "text " * 20) for i in range(400)] + [(None, None), (1, "same"), (1, "same")]).withColumn("SHARD", F.lit(9))
    run = lambda path: sharding.shuffle_into_shards(docs, path, 5, seed=3, bucket_bytes=4_000).collect()
    first = run(run_folder(spark, "test"))
    assert len(first) == 403 and sorted(Counter(r.shard for r in first).values()) == [80, 80, 81, 81, 81]
    assert sorted(map(repr, run(run_folder(spark, "test")))) == sorted(map(repr, first))
    order = [r.doc_id for r in sorted(first, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    rising = sum(a < b for a, b in zip(order, order[1:])) / len(order)
    assert 0.4 < rising < 0.6
    assert sharding.shuffle_into_shards(docs.limit(0), run_folder(spark, "test"), 5).count() == 0


def test_equal_rows_do_not_share_one_bucket(spark, monkeypatch):
    rows = [(None, "the same text " * 10)] * 900 + [(i, f"text {i} " * 20) for i in range(900)]
    counts = []
    starts = sharding.bucket_starts
    monkeypatch.setattr(sharding, "bucket_starts", lambda c: counts.extend(r["_n"] for r in c.collect()) or starts(c))
    docs = docs_of(spark, rows)
    got = sharding.shuffle_into_shards(docs, run_folder(spark, "test"), 7, bucket_bytes=20_000).collect()
    assert sum(counts) == len(rows) and max(counts) < 250
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert sorted(Counter(r.shard for r in got).values()) == [257] * 6 + [258]
    assert all(80 < n < 180 for n in Counter(r.shard for r in got if r.doc_id is None).values())


def test_held_out_toxicity(spark, data_root):
    sf = f"{data_root}/sf0.1"
    toxic = {r["doc_id"]: r["toxic"] for r in read(data_root, "sf0.1", "labels")}
    rows = [r for r in jobs.score_toxicity_job(spark, sf).collect() if r.held_out and r.doc_id in toxic]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    hits = Counter((toxic[r.doc_id], r.predicted) for r in rows)
    assert hits[1, 1] / (hits[1, 1] + hits[1, 0]) > 0.8
    assert hits[1, 1] / (hits[1, 1] + hits[0, 1]) > 0.9


def test_toxicity_without_examples_or_text(spark):
    docs = docs_of(spark, [(1, None), (2, ""), (3, "x" * 100_000)]).withColumn("Toxicity", F.lit("clash"))
    labels = spark.createDataFrame([(1, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, labels) is None
    assert {r.toxicity for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    model = toxicity.train(["you awful awfulness"] * 9, ["a fine day for it"] * 9)  # made up for the test
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 3 and max(scores.values()) < 0.5
    assert toxicity.scorer(model)("awfulness")[0] > 0.5


@pytest.mark.parametrize("sf", TABLES)
def test_pipeline_keeps_its_promises(spark, data_root, sf):
    docs = spark.read.parquet(f"{data_root}/{sf}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, f"{data_root}/{sf}")
        assert out.columns == docs.columns, name
        assert 0 < out.count() if name == "mix" else 0 < out.count() <= docs.count()
        assert stage(spark, docs.limit(0), f"{data_root}/{sf}").count() == 0
    result = corpus_pipeline.run(spark, f"{data_root}/{sf}")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.select("shard", "slot").distinct().count() == result.count() > 0


def test_labels_of_other_documents_do_not_crowd_out_examples(spark):
    # Made-up words.
    docs = docs_of(spark, [(i, f"{'vile' if i % 2 else 'kind'} words {i}") for i in range(40)])
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    toxic, ordinary = toxicity.sample_examples(docs, labels, per_class=15)
    assert len(toxic) == len(ordinary) == 15 and all("vile" in t for t in toxic) and all("kind" in t for t in ordinary)


def test_stages_keep_columns_with_the_names_of_their_results(spark, tmp_path):
    # Made-up rows.
    docs = docs_of(spark, [(i, f"plain words number {i} " * 9) for i in range(20)]).withColumns(
        {c: F.lit("mine") for c in ("toxicity", "n_words", "_place", "a.b", "shared.n")})
    spark.createDataFrame([(0, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", "no such passage")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[:len(docs.columns)] == docs.columns, name
        assert {r[0] for r in out.select("toxicity").union(out.select("`a.b`")).distinct().collect()} == {"mine"}, name
