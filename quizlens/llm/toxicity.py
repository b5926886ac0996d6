"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled examples: one of text that
marks toxic documents, one of ordinary text. Each window of a document is
compressed with both. A window that the toxic dictionary shortens more counts
towards toxicity; how much is calibrated on the examples.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import per_text, without

SAMPLE_PER_CLASS = 3_000  # labelled documents of each class to learn from
SAMPLE_CHARS = 50_000  # longest document to learn from
TOXIC_WORDS = 200
TOXIC_SCORE = 5.0
ORDINARY_BYTES = 8_192
LEVEL = 5
GAINS = range(3, 9)  # bytes saved by the toxic dictionary from which windows are counted

_LONGEST = 64  # bytes in a window; longer words are several windows
_MEMO = 500_000

# Small letters, digits and what lies beyond ASCII stay; other ASCII becomes a space.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# The matcher doesn't look at the last bytes of its input or dictionary, so both end with filling.
_FILL = b"\0" * 12


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the weights that turn counted windows into a score."""

    toxic: bytes
    ordinary: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]


def windows(text: str | None) -> list[bytes]:
    """The words of a text in small letters, very long ones cut into several windows."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    if len(words) and max(map(len, words)) > _LONGEST:
        words = [w[i:i + _LONGEST] for w in words for i in range(0, len(w), _LONGEST)]
    return words


def _gains(toxic: bytes, ordinary: bytes):
    """A function giving the bytes that the toxic dictionary saves on a window against the ordinary one."""
    with_dictionary = []
    for content in (ordinary, toxic):
        d = zstandard.ZstdCompressionDict(_FILL + content + _FILL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        with_dictionary.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False).compress)
    by_ordinary, by_toxic = with_dictionary

    class Memo(dict):
        def __missing__(self, word: bytes) -> int:
            if len(self) >= _MEMO:
                self.clear()
            window = b" " + word + b" " + _FILL
            gain = self[word] = len(by_ordinary(window)) - len(by_toxic(window))
            return gain

    return Memo().__getitem__


def _features(text: str | None, gain) -> list[float]:
    words = windows(text)
    if not words:
        return [0.0] * (len(GAINS) + 2)
    counts = Counter(map(gain, words))
    return [float(max(counts)), *(math.log1p(sum(n for g, n in counts.items() if g >= k)) for k in GAINS),
            math.log(len(words))]


def train(toxic_texts: list[str], ordinary_texts: list[str]) -> ToxicityModel | None:
    """Build both dictionaries and calibrate the score; None when either class has no example.

    The toxic dictionary holds the words whose share of documents is most surely
    higher in toxic examples, the surest last, where matches are cheapest. The
    ordinary one holds the most frequent words of ordinary examples.
    """
    if not toxic_texts or not ordinary_texts:
        return None
    in_toxic = Counter(w for t in toxic_texts for w in set(windows(t)))
    in_ordinary = Counter(w for t in ordinary_texts for w in set(windows(t)))
    n, m = len(toxic_texts), len(ordinary_texts)

    def sureness(word: bytes) -> float:
        x, y = in_toxic[word], in_ordinary[word]
        p = (x + y) / (n + m)
        return (x / n - y / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m) + 1e-12)

    marks = sorted(((sureness(w), w) for w, x in in_toxic.items() if x >= 2), reverse=True)
    marks = [w for z, w in marks[:TOXIC_WORDS] if z >= min(TOXIC_SCORE, marks[0][0])]
    usual = sorted(in_ordinary, key=lambda w: (-in_ordinary[w], w))
    toxic = b" " + b" ".join(reversed(marks)) + b" "
    ordinary = (b" " + b" ".join(reversed(usual[:ORDINARY_BYTES])) + b" ")[-ORDINARY_BYTES:]
    gain = _gains(toxic, ordinary)
    x = np.array([_features(t, gain) for t in [*toxic_texts, *ordinary_texts]])
    y = np.r_[np.ones(n), np.zeros(m)]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return ToxicityModel(toxic, ordinary, tuple(centre), tuple(scale), tuple(_logistic((x - centre) / scale, y)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression; the last is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + 0.1 * w)
    return w


def scorer(model: ToxicityModel | None):
    """A function that gives the score of a text, from 0 to 1."""
    if model is None:
        return lambda text: (0.0,)
    gain = _gains(model.toxic, model.ordinary)
    centre, scale, weights = map(np.array, (model.centre, model.scale, model.weights))

    def score(text: str | None) -> tuple[float]:
        x = (np.array(_features(text, gain)) - centre) / scale
        return (float(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))),)

    return score


def sample_examples(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                    max_chars: int = SAMPLE_CHARS) -> tuple[list[str], list[str]]:
    """Texts of toxic and of ordinary labelled documents, at most per_class each, the same on every run."""
    chosen = []
    for toxic in (1, 0):
        # Labels may cover many more documents than these.
        ids = (labels.where(F.col("toxic") == toxic).select("doc_id").join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where(
            F.length("text").between(1, max_chars)).orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_class)
        chosen.append([r.text for r in texts.collect()])
    return chosen[0], chosen[1]


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                   max_chars: int = SAMPLE_CHARS) -> ToxicityModel | None:
    """Train on labelled documents: docs has doc_id and text, labels has doc_id and toxic (0 or 1).

    At most per_class documents of each class are read onto the driver, and none
    longer than max_chars. Longer ones are scored whole all the same.
    Labels that are null or name no document are ignored.
    """
    return train(*sample_examples(docs, labels, per_class, max_chars))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """docs with toxicity, from 0 (ordinary) to 1 (toxic), from the whole text alone.

    Without a model (no examples of one class) every score is 0. An empty or null
    text scores as one without toxic windows. A column `toxicity` is replaced.
    """
    score = per_text(lambda: scorer(model), "score double")
    return without(docs, "toxicity").select("*", score("text")["score"].alias("toxicity"))
