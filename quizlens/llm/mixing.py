"""Mix sources to target weights.

The words of each source are packed into blocks of a fixed length. The mix is a
row of slots, dealt to output shards. For each shard a multinomial draw says how
many of its slots each source fills, given what the source fills in all, so that
the whole mix meets its targets. A source's slots run through a pseudorandom
permutation of its blocks, then another, so that no block is used once more than
the rest need. Slots and blocks are joined by source and block number.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored, without

BLOCK_WORDS = 128
SLOTS_PER_SHARD = 8_192
MAX_REPEATS = 3

WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD)


@dataclass(frozen=True)
class Source:
    """One source of the mix: its number, its words, the words the mix should take, and the slots these fill."""

    number: int
    name: str | None
    words: int
    target: float
    blocks: int
    slots: int


def share_targets(words: list[int], weights: list[float], total: float, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split `total` words by weight; a source stops at max_repeats times its own, and others share the excess."""
    targets = [0.0] * len(words)
    open_ = {i for i, w in enumerate(words) if weights[i] > 0}
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * words[i]}
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_repeats * words[i])
            left -= targets[i]
        open_ -= full
    return targets


def plan_sources(words: Mapping[str | None, int], weights: Mapping[str | None, float], block_words: int = BLOCK_WORDS,
                 total: float | None = None, max_repeats: int = MAX_REPEATS) -> list[Source]:
    """The sources in order of name (code points, null last) with targets and slots."""
    names = sorted(words, key=lambda s: (s is None, s or ""))
    sizes = [words[s] for s in names]
    targets = share_targets(sizes, [weights[s] for s in names], sum(sizes) if total is None else total, max_repeats)
    out = []
    for i, (name, n, target) in enumerate(zip(names, sizes, targets)):
        blocks = -(-n // block_words)
        rounds, rest = divmod(target, n) if n else (0, 0)
        # A whole round takes every word once; the rest is that share of the blocks.
        slots = int(rounds) * blocks + (round(rest / n * blocks) if n else 0)
        out.append(Source(i, name, n, target, blocks, min(slots, max_repeats * blocks)))
    return out


def _rng(*key) -> np.random.Generator:
    return np.random.default_rng(int.from_bytes(hashlib.blake2b(repr(key).encode(), digest_size=16).digest(), "little"))


def _drawn(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of n draws without replacement are good."""
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, n)) if good and n else 0
    # The library's exact draw ends here; the distribution is normal by now.
    total = good + bad
    mean = n * good / total
    spread = math.sqrt(mean * bad / total * (total - n) / (total - 1))
    return int(min(good, n, max(0, n - bad, round(rng.normal(mean, spread)))))


def draw_shard(slots: list[int], shard: int, shards: int, slots_per_shard: int, seed: int) -> tuple[list[int], list[int]]:
    """Source counts of one output shard, and how many slots each source fills in the shards before it.

    `slots` are the sources' slots in the whole mix. Counts are multinomial given
    these sums. The draw halves the range of shards until one is left, so each
    shard finds its own counts without those of the others.
    """
    here, before = list(slots), [0] * len(slots)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = _rng(seed, low, high)
        room = min((middle - low) * slots_per_shard, sum(here))
        left, rest = [], sum(here)
        for n in here:
            rest -= n
            left.append(_drawn(rng, n, rest, room))
            room -= left[-1]
        if shard < middle:
            here, high = left, middle
        else:
            before = [b + x for b, x in zip(before, left)]
            here, low = [n - x for n, x in zip(here, left)], middle
    return here, before


def permuted(index: np.ndarray, size: int, *key) -> np.ndarray:
    """Places of `index` in a pseudorandom permutation of 0 .. size - 1 that needs no memory.

    A Feistel network permutes the next power of four; places beyond size are permuted again.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _rng(*key).integers(0, 1 << 63, 4, dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def mix_slots(spark, sources: list[Source], seed: int = 0, slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """(shard, slot, source, block): which block of which source fills each slot of the mix."""
    slots = [s.slots for s in sources]
    blocks = [s.blocks for s in sources]
    shards = max(1, -(-sum(slots) // slots_per_shard))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts, before = draw_shard(slots, int(shard), shards, slots_per_shard, seed)
                source, block = [], []
                for s, (n, start) in enumerate(zip(counts, before)):
                    turn = np.arange(start, start + n)
                    for r in range(start // max(blocks[s], 1), (start + n - 1) // max(blocks[s], 1) + 1 if n else 0):
                        at = turn[turn // blocks[s] == r] % blocks[s]
                        block.append(permuted(at, blocks[s], seed, s, r))
                        source.append(np.full(len(at), s))
                if source:
                    order = _rng(seed, "order", int(shard)).permutation(sum(counts))
                    yield pd.DataFrame({"shard": int(shard), "slot": np.arange(len(order)),
                                        "source": np.concatenate(source)[order], "block": np.concatenate(block)[order]})

    return spark.range(shards).repartition(min(shards, 10_000), "id").mapInPandas(
        fill, "shard long, slot long, source int, block long")


def count_words(docs: DataFrame, *more) -> DataFrame:
    """Stored table of row (a number of its own), doc_id, source, words and more, one row per document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
                              words.alias("words"), F.xxhash64("doc_id", "text").alias("order"), *more), "mix-documents")


def source_words(rows: DataFrame) -> dict[str | None, int]:
    """Words per source. A mix names a weight for each source, so they are few enough for the driver."""
    return {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("words").alias("n")).collect()}


def pack(rows: DataFrame, sources: list[Source], block_words: int = BLOCK_WORDS) -> DataFrame:
    """(row, source, block, first, n): the n words of a document from its word `first` that lie in a block.

    Documents follow one another in a seeded order within their source. Their
    places come from sums over groups of documents, so no task orders a whole source.
    """
    spark = rows.sparkSession
    numbers = F.broadcast(spark.createDataFrame([(s.number, s.name) for s in sources], "number int, name string"))
    groups = int(math.sqrt(rows.count())) + 1
    full = rows.where("words > 0").join(numbers, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "words", "order", "number", F.pmod("order", F.lit(groups)).alias("group"))
    so_far = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    base = full.groupBy("number", "group").agg(F.sum("words").alias("n")).select(
        "number", "group", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("base"))
    within = Window.partitionBy("number", "group").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("words").over(within), F.lit(0))
    placed = full.join(base, ["number", "group"]).select("row", "number", "words", start.alias("start"))
    size = F.lit(block_words)
    end = F.col("start") + F.col("words")
    last = F.expr(f"(start + words - 1) div {block_words}L")
    pieces = placed.select("row", F.col("number").alias("source"), "start", end.alias("end"),
                           F.explode(F.sequence(F.expr(f"start div {block_words}L"), last)).alias("block"))
    low, high = F.greatest("start", F.col("block") * size), F.least("end", (F.col("block") + 1) * size)
    return pieces.select("row", "source", "block", (low - F.col("start")).alias("first"), (high - low).alias("n"))


def _cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """For each text the stretches holding `n` words from word `first`, blanks inside them kept."""
    out = []
    for text, wanted in zip(texts, cuts):
        spans = np.array([m.span() for m in _WORD.finditer(text)], dtype=np.int64)
        out.append([text[spans[c["first"], 0]:spans[c["first"] + c["n"] - 1, 1]] for c in wanted])
    return pd.Series(out)


def mix_stretches(rows: DataFrame, sources: list[Source], seed: int = 0, block_words: int = BLOCK_WORDS,
                  slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """(row, doc, shard, slot, text): the mix, one row per stretch of a document in a slot.

    `rows` are count_words rows with a struct `doc` that holds the text.
    """
    slots = mix_slots(rows.sparkSession, sources, seed, slots_per_shard)
    # The planner can't see how many slots there are, and would broadcast them.
    taken = pack(rows.select("row", "source", "words", "order"), sources, block_words).join(
        slots.hint("merge"), ["source", "block"]).groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "first", "n")).alias("cuts"))
    cut = F.pandas_udf(_cut, "array<string>")
    return rows.join(taken, "row").select("row", "doc", "cuts", cut("doc.text", "cuts").alias("texts")).select(
        "row", "doc", F.explode(F.arrays_zip("cuts", "texts")).alias("cut")).select(
        "row", "doc", "cut.cuts.shard", "cut.cuts.slot", F.col("cut.texts").alias("text"))


def words_taken(stretches: DataFrame) -> DataFrame:
    """(row, taken): the words that the mix holds of each document it uses, repeats counted."""
    return stretches.groupBy("row").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 0,
                  block_words: int = BLOCK_WORDS, slots_per_shard: int = SLOTS_PER_SHARD) -> DataFrame:
    """The mixed documents: docs' columns, then shard and slot, one row per stretch of a document in a slot.

    docs needs `doc_id`, `text` and `source`. The mix has as many words as docs;
    weights default to weigh_in_turn(). `text` is the stretch that lies in the
    slot's block, and a column `n_chars` is its length. A document may come up to
    three times, or not at all. Documents without words are in no block. Columns of
    docs named shard or slot are replaced.
    """
    plain = without(docs, "shard", "slot")
    rows = count_words(plain, F.struct(*[f"`{c}`" for c in plain.columns]).alias("doc"))
    found = source_words(rows)
    sources = plan_sources(found, weights or weigh_in_turn(found), block_words)
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mix_stretches(rows, sources, seed, block_words, slots_per_shard).select(
        *[own.get(c.lower(), F.col(f"doc.`{c}`")).alias(c) for c in plain.columns], "shard", "slot")


def weigh_in_turn(names) -> dict[str | None, int]:
    """Weights 1, 2, 3, 1, ... for the sources in order of name, null last."""
    return {s: i % 3 + 1 for i, s in enumerate(sorted(names, key=lambda s: (s is None, s or "")))}
