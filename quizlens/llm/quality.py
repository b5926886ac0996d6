"""Quality rules per document, and verdicts on whole hosts.

Each document is measured by itself. The failures are then counted per host, and
a host's failure rate is shrunk towards that of all hosts with a beta prior
fitted to them, so that a host with few documents isn't judged by chance. The
documents of a host that mostly fails go, even those that pass by themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import per_text, stored

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.5

SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Odd multipliers that mix the words of a window into one 64-bit number.
_MIX = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) | 1 for k in range(64)], dtype=np.uint64)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside any window of consecutive words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    # Python's 64-bit string hash stands for the word; windows are compared by
    # position-weighted sums of them.
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        x = ids[k:k + n] ^ (ids[k:k + n] >> np.uint64(29))
        sums += x * _MIX[k % len(_MIX)]
    order = np.argsort(sums, kind="stable")
    ranked = sums[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    twice = np.zeros(n, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    starts[at] += 1
    starts[at + window] -= 1
    return int((np.cumsum(starts[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words are runs of anything but ASCII white space. n_dup_lines counts lines
    with a word that equal an earlier line. A null text measures as an empty one.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def beta_prior(hosts: DataFrame) -> DataFrame:
    """One row (a, b): the beta distribution of host failure rates, by moments.

    hosts has `docs` and `failed`. With fewer than two hosts, or rates that vary
    no more than chance explains, it is a prior of a hundred documents at the
    common rate.
    """
    rate = F.col("failed") / F.col("docs")
    m, v, chance = F.col("m"), F.col("v"), F.col("m") * (1 - F.col("m")) * F.col("inverse")
    between = F.greatest(v - chance, F.lit(0.0))
    strength = F.when(between > 0, F.least(F.lit(100.0), F.greatest(F.lit(1.0), m * (1 - m) / between - 1)))
    return (
        hosts.agg((F.sum("failed") / F.sum("docs")).alias("m"), F.var_samp(rate).alias("v"),
                  F.avg(1 / F.col("docs")).alias("inverse"))
        .select(m.alias("m"), F.coalesce(strength, F.lit(100.0)).alias("s"))
        .select((m * F.col("s")).alias("a"), ((1 - m) * F.col("s")).alias("b"))
    )


def judge_quality(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS,
                  max_repeat_percent: float = MAX_REPEAT_PERCENT, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per document: doc_id, host, its measures, base_failed, host_rate and kept.

    docs needs `doc_id`, `text` and the host column; rows without a host form a
    host of their own. A document fails by itself with fewer than min_words words
    or more than max_repeat_percent of them in repeated windows. host_rate is the
    shrunk failure rate of its host, and a document is kept if it passes and its
    host's rate is at most max_host_rate. Repeated rows count and return as often
    as they come.
    """
    measured = per_text(lambda: measure, MEASURES)
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), measured("text").alias("m"))
    failed = (F.col("m.n_words") < min_words) | (
        100 * F.col("m.n_repeat_words") > max_repeat_percent * F.col("m.n_words"))
    rows = stored(rows.select("doc_id", "host", "m.*", failed.alias("base_failed")), "quality-measures")
    hosts = rows.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = stored(hosts, "quality-hosts")
    prior = beta_prior(hosts).first()
    a, b = prior["a"] or 0.0, prior["b"] or 0.0
    rates = hosts.select(F.col("host").alias("_host"),
                         ((F.col("failed") + F.lit(a)) / (F.col("docs") + F.lit(a + b))).alias("host_rate"))
    return (
        rows.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
    )
