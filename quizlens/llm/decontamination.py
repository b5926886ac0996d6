"""Benchmark decontamination: find benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words parted by single spaces. Each window of
consecutive benchmark words is a pattern, and a document is read once, whatever
the number of patterns. Matches are mapped back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import per_text, stored, without

WINDOW_WORDS = 10
# Benchmark text held by one automaton. Each word begins a window of its own, so an
# automaton takes some hundred times the memory of its text.
BLOCK_BYTES = 1 << 20

# Words are runs of ASCII letters and digits and of all other characters beyond
# ASCII. On UTF-8 bytes: capitals to small letters, other ASCII to a space.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                  for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = ("n_words long, first array<long>, last array<long>, start array<long>, end array<long>, "
         "items array<string>")


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def _line(words: list[bytes]) -> str:
    # One character per byte: matching needs no more, and offsets stay simple.
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def patterns_of(items: list[tuple[str, str | None]], window_words: int) -> dict[str, tuple[int, list[str]]]:
    """Every window of the items' words, with its length and the items that hold it.

    An item shorter than a window is one window; an item without words has none.
    """
    held: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(len(words) - window_words, 0) + 1 if words else 0):
            window = words[at:at + window_words]
            held.setdefault(_line(window), (len(window), set()))[1].add(item)
    return {line: (n, sorted(ids)) for line, (n, ids) in held.items()}


def _scanner(patterns: dict[str, tuple[int, list[str]]]):
    automaton = ahocorasick.Automaton()
    for line, value in patterns.items():
        automaton.add_word(line, value)
    if patterns:
        automaton.make_automaton()

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        if not words or not patterns:
            return len(words), [], [], [], [], []
        line = _line(words)
        ends, sizes, items = [], [], set()
        for end, (size, ids) in automaton.iter(line):
            ends.append(end)
            sizes.append(size)
            items.update(ids)
        if not ends:
            return len(words), [], [], [], [], []
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        last = np.searchsorted(spaces, ends) - 1
        first = last - np.array(sizes) + 1
        runs = merged_runs(zip(first.tolist(), last.tolist()))
        places = [m.span() for m in _WORD.finditer(text)]
        return (len(words), [a for a, _ in runs], [b for _, b in runs], [places[a][0] for a, _ in runs],
                [places[b][1] for _, b in runs], sorted(items))

    return scan


def merged_runs(runs) -> list[tuple[int, int]]:
    """Runs (first, last) of word numbers joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, text))
        size += len(text.encode("utf-8", "surrogatepass"))
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs with n_words, n_hit, items and passages: the benchmark text each document repeats.

    docs needs `text`; benchmark needs `item_id` and `text`. n_hit counts the
    words inside any occurrence of a window. `items` lists the distinct item ids
    (as text, sorted) with an occurring window; `passages` gives the matched
    stretches as character offsets (start, end) into the original text.

    A null or wordless text has no words and no hits. Benchmark rows without id
    or text are ignored, repeated ones count once. Columns of docs with the names
    above are replaced. A benchmark beyond `block_bytes` is searched in blocks,
    one automaton and one pass over the documents for each.
    """
    out = without(docs, "n_words", "n_hit", "items", "passages", "_found")
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    found: list[str] = []
    for block in _blocks(items, block_bytes):
        if found:
            out = stored(out, "benchmark-block")
        patterns = patterns_of(block, window_words)
        name = f"_found{len(found)}"
        out = out.withColumn(name, per_text(lambda p=patterns: _scanner(p), FOUND)("text"))
        found.append(name)
    if not found:
        found = ["_found0"]
        out = out.withColumn("_found0", per_text(lambda: _scanner({}), FOUND)("text"))
    if len(found) == 1:
        out = out.withColumnRenamed("_found0", "_found")
    else:
        out = out.withColumn("_found", _joined(found)).drop(*found)
    n_hit = F.aggregate(F.arrays_zip("_found.first", "_found.last"), F.lit(0).cast("long"),
                        lambda n, r: n + r["last"] - r["first"] + 1)
    return out.select(
        *[f"`{c}`" for c in out.columns if c != "_found"],
        F.col("_found.n_words").alias("n_words"), n_hit.alias("n_hit"), F.col("_found.items").alias("items"),
        F.arrays_zip("_found.start", "_found.end").alias("passages"),
    )


def _joined(found: list[str]):
    """One result from those of several blocks: all items, and runs joined across blocks."""
    import pandas as pd

    def join(*parts: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for results in zip(*(p.to_dict("records") for p in parts)):
            char = {}
            for r in results:
                char.update({("a", a): s for a, s in zip(r["first"], r["start"])})
                char.update({("b", b): e for b, e in zip(r["last"], r["end"])})
            runs = merged_runs((a, b) for r in results for a, b in zip(r["first"], r["last"]))
            rows.append((results[0]["n_words"], [a for a, _ in runs], [b for _, b in runs],
                         [char["a", a] for a, _ in runs], [char["b", b] for _, b in runs],
                         sorted({i for r in results for i in r["items"]})))
        return pd.DataFrame(rows, columns=["n_words", "first", "last", "start", "end", "items"])

    join.__annotations__ = {"parts": pd.DataFrame, "return": pd.DataFrame}
    return F.pandas_udf(join, FOUND)(*found)
