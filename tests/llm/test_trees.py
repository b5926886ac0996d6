"""Merkle manifests and conversation tries against plain versions that hold everything in memory."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quizlens.llm.merkle import digest_of, fold, prove_rows
from quizlens.llm.prefix_trie import prefix_trie, turn_lists
from tests.llm.rows import docs_of, read


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_proofs(rows):
    """{(id, leaf): (subroot, root, siblings)} of (id, lang, leaf) rows."""
    trees = {}
    for row_id, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(lang, []).append((row_id, leaf))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    grown = {x: levels_over([leaf for _, leaf in trees[x]]) for x in langs}
    top = levels_over([grown[x][-1][0] for x in langs])
    found = {}
    for n, lang in enumerate(langs):
        for i, key in enumerate(trees[lang]):
            siblings = []
            for levels, at in ((grown[lang], i), (top, n)):
                for level in levels[:-1]:
                    siblings += level[at ^ 1:(at ^ 1) + 1]
                    at //= 2
            found[key] = (grown[lang][-1][0], top[-1][0], siblings)
    return found


@pytest.mark.parametrize("height", [3, 12])
def test_proofs_equal_trees_in_memory(spark, height):
    draw = random.Random(height)
    rows = [(i, draw.choice([None, "", "de", "é", "en", "en", "en"]), sha(str(i))) for i in range(150)]
    rows += [(None, "en", sha("x")), (None, "en", sha("y")), (700, "only", sha("7"))]
    now = {i: sha("now", str(i)) for i in range(0, 150, 9)}
    df = spark.createDataFrame([(*r, now.get(r[0]), 1) for r in rows], "doc_id long, lang string, leaf string, now string, `a.b` int")
    want = plain_proofs(rows)
    got = prove_rows(df, height=height).collect()
    assert len(got) == len(rows) == len({(r.id, r.leaf) for r in got})
    for r in got:
        subroot, root, siblings = want[r.id, r.leaf]
        assert (r.subroot, r.root, [s[1:] for s in r.proof if s != ">"]) == (subroot, root, siblings)
        assert fold(r.leaf, r.proof) == root
        assert r.version_root == fold(now.get(r.id, r.leaf), r.proof)
        assert r.verified == (r.id not in now)


def test_repeated_rows_are_leaves_and_empty_tables_have_none(spark):
    df = spark.createDataFrame([(1, None, sha("a"), None)] * 5, "doc_id long, lang string, leaf string, now string")
    got = prove_rows(df).collect()
    assert len(got) == 5 and {r.root for r in got} == {levels_over([sha("a")] * 5)[-1][0]}
    assert prove_rows(df.limit(0)).collect() == []


def test_digests_tell_null_from_text(spark):
    docs = docs_of(spark, [(1, None), (2, ""), (3, "-"), (4, "é" * 100_000)])
    got = [r[0] for r in docs.orderBy("doc_id").select(digest_of("doc_id", "text")).collect()]
    assert got == [sha("1:1", "-"), sha("1:2", "0:"), sha("1:3", "1:-"), sha("1:4", "200000:", "é" * 100_000)]


def plain_trie(conversations):
    members, below = {(): []} if conversations else {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for path in members:
        if path:
            below.setdefault(path[:-1], []).append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        these = members[path]
        leaves[path] = sum(leaves[p] for p in below.get(path, [])) or 1
        saved[path] = sum(saved[p] for p in below.get(path, [])) + (len(these) - 1) * (len(path[-1][1].encode()) if path else 0)
        ends = ",".join(str(c) for c in sorted(these) if len(conversations[c]) == len(path))
        rows.append((min(these), len(path), min(members[path[:-1]]) if path else None, len(these), len(below.get(path, [])),
                     leaves[path], saved[path], sha(ends)))
    return sorted(rows, key=lambda r: r[:2])


def trie_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_trie_equals_one_in_memory(spark):
    # Made-up turns of few words, so that beginnings are shared at all depths, over several rows of eight.
    draw = random.Random(3)
    made = [[(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", ""])) for _ in range(30)] for _ in range(3)]
    conversations = {}
    for c in range(-20, 60):
        shared = draw.choice(made)[:draw.choice([0, 1, 7, 8, 9, 16, 17, 30])]
        conversations[c] = shared + [("user", draw.choice("xyz")) for _ in range(draw.choice([0, 0, 1, 9]))]
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    empty = [(c,) for c, turns in conversations.items() if not turns]
    without_turns = spark.createDataFrame(empty, "conv_id long").select("conv_id", F.slice(F.lit(None).cast(
        lists.schema["turns"].dataType), 1, 1).alias("turns")).select("conv_id", F.coalesce("turns", F.array().cast(lists.schema["turns"].dataType)))
    assert empty and trie_rows(prefix_trie(lists.union(without_turns))) == plain_trie(conversations)
    assert prefix_trie(lists.limit(0)).collect() == []


def test_turns_are_ordered_and_nulls_are_empty(spark):
    # Made-up turns: one without a number, one repeated, one without role and text.
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (1, 2, "user", "c"), (2, 0, "user", "a"), (2, 1, "", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("TURNS", F.lit(0))
    want = plain_trie({1: [("user", "a"), ("", ""), ("user", "c"), ("user", "c")], 2: [("user", "a"), ("", "")]})
    assert trie_rows(prefix_trie(turn_lists(df))) == want


def test_trie_of_the_given_conversations(spark, data_root):
    conversations = {}
    for r in sorted(read(data_root, "sf0.01", "conversations"), key=lambda r: r["turn"]):
        conversations.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    table = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    assert trie_rows(prefix_trie(turn_lists(table))) == plain_trie(conversations)
