"""The most similar vectors of a large set, by cosine.

Comparing all pairs grows with the square of the set, and so does joining on shared
terms, as common terms stand in most vectors. So each vector is put into the list
of the centre it is closest to, and is compared only with the vectors of the few
lists closest to it. How many that takes is measured on a sample.

Within the lists, vectors are compared by short signatures. The best candidates'
cosines are then computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.sources.text import save_table

# Numbers in a signature, of which the first are the weights of the most frequent terms.
SIGNATURE = 256
FREQUENT_TERMS = 64
# Vectors that centres and the number of lists to search are learned from.
SAMPLE = 20_000
MAX_LISTS = 4_096
# Share of the sample's true neighbours that the searched lists must hold.
RECALL = 0.98
# Asking vectors compared at once, and candidates of each vector whose cosines are computed in full.
BLOCK = 1_024
CANDIDATES = 24
# Groups that the asking vectors are dealt into. Small sets take fewer groups, and very
# large ones more, so that a group's signatures fit into memory.
GROUPS = 24
SMALL_GROUP = 512
LARGE_GROUP = 100_000


def term_vectors(entries: DataFrame) -> DataFrame:
    """(id, terms, weights, norm): one vector for each id of (id, term, weight) rows, weights of a term summed.

    Terms are in order. Vectors of length 0 are left out, as they are similar to nothing.
    """
    summed = entries.groupBy("id", "term").agg(F.sum("weight").alias("weight")).where("weight <> 0")
    grouped = summed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("v"))
    weights = F.col("v.weight")
    norm = F.sqrt(F.aggregate(weights, F.lit(0.0), lambda total, w: total + w * w))
    return grouped.select("id", F.col("v.term").alias("terms"), weights.alias("weights"), norm.alias("norm")).where("norm > 0")


def _signatures(vectors: DataFrame) -> DataFrame:
    """vectors with a `signature`: frequent terms have a place of their own, others share the rest by hash.

    A signature is a unit vector. Most of its numbers are 0, so only the places and values of the others are kept.
    """
    top = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().orderBy(F.desc("count"), "term").limit(FREQUENT_TERMS)
    own = {r[0]: i for i, r in enumerate(top.select(F.xxhash64("term")).collect())}

    def signature(hashes: pd.Series, weights: pd.Series) -> pd.DataFrame:
        rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        terms, values = np.concatenate(hashes.tolist()), np.concatenate(weights.tolist())
        places = FREQUENT_TERMS + terms % (SIGNATURE - FREQUENT_TERMS)
        signs = np.where(terms >> 40 & 1, 1.0, -1.0)
        for term, place in own.items():
            places[terms == term], signs[terms == term] = place, 1.0
        out = np.zeros((len(hashes), SIGNATURE), dtype=np.float32)
        np.add.at(out, (rows, places), values * signs)
        out = _unit(out)
        used = [np.flatnonzero(row) for row in out]
        return pd.DataFrame({"places": [u.astype(np.int16) for u in used], "values": [row[u] for row, u in zip(out, used)]})

    signature.__annotations__ = {"hashes": pd.Series, "weights": pd.Series, "return": pd.DataFrame}
    hashes = F.transform("terms", lambda t: F.xxhash64(t))
    signed = F.pandas_udf(signature, "places array<smallint>, values array<float>")(hashes, F.col("weights"))
    return vectors.withColumn("signature", signed).select("*", "signature.places", "signature.values").drop("signature")


def _whole(rows: pd.DataFrame) -> np.ndarray:
    """The signatures of rows with all their numbers."""
    out = np.zeros((len(rows), SIGNATURE), dtype=np.float32)
    if len(rows):
        row = np.repeat(np.arange(len(rows)), [len(p) for p in rows["places"]])
        out[row, np.concatenate(rows["places"].tolist()).astype(np.int64)] = np.concatenate(rows["values"].tolist())
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


@dataclass
class Lists:
    """The centres of the lists, and how many lists a vector must search."""

    centres: np.ndarray
    searched: int

    def nearest(self, signatures: np.ndarray, n: int) -> np.ndarray:
        scores = signatures @ self.centres.T
        return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def learn_lists(signatures: np.ndarray, n: int, k: int, recall: float = RECALL, passes: int = 8) -> Lists:
    """Fit list centres to a sample of a set of n vectors, and find how many lists hold most of the k nearest neighbours.

    Neighbours within the sample are further apart than in the whole set, so
    searching for them takes at least as many lists.
    """
    draw = np.random.default_rng(42)
    size = min(MAX_LISTS, len(signatures), max(1, round(n ** 0.5 / 2)))
    lists = Lists(signatures[draw.choice(len(signatures), size, replace=False)], size)
    for _ in range(passes):
        member = lists.nearest(signatures, 1)[:, 0]
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, member, signatures)
        filled = np.bincount(member, minlength=size) > 0
        lists.centres[filled] = _unit(sums[filled])
    member = lists.nearest(signatures, 1)[:, 0]
    asked = draw.choice(len(signatures), min(500, len(signatures)), replace=False)
    scores = signatures[asked] @ signatures.T
    scores[np.arange(len(asked)), asked] = -2
    true = np.argsort(-scores, axis=1)[:, :min(k, max(1, len(signatures) - 1))]
    # The place, in the order of search, of the list that holds each true neighbour.
    place = np.argsort(lists.nearest(signatures[asked], size), axis=1)
    needed = np.sort(np.take_along_axis(place, member[true], axis=1).ravel())
    lists.searched = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1
    return lists


class Search:
    """Vectors that look for neighbours, each in its own lists, with the best candidates found so far."""

    def __init__(self, asking: pd.DataFrame) -> None:
        self.ids, self.signatures = asking["id"].to_numpy(), _whole(asking)
        lists = np.stack(asking["lists"].to_numpy())
        order = np.argsort(lists, axis=None, kind="stable")
        self.lists, self.rows = lists.ravel()[order], order // lists.shape[1]
        # One more than needed, as a vector finds itself too.
        self.scores = np.full((len(asking), CANDIDATES + 1), -2, dtype=np.float32)
        self.others = np.zeros(self.scores.shape, dtype=np.int64)

    def compare(self, number: int, held: pd.DataFrame) -> None:
        """Compare some vectors of a list with all those that search it."""
        first, last = np.searchsorted(self.lists, [number, number + 1])
        ids, signatures = held["id"].to_numpy(), _whole(held)
        for start in range(first, last, BLOCK):
            rows = self.rows[start:min(last, start + BLOCK)]
            scores = self.signatures[rows] @ signatures.T
            better = scores.max(axis=1) > self.scores[rows].min(axis=1)
            rows = rows[better]
            scores = np.hstack([self.scores[rows], scores[better]])
            best = np.argpartition(-scores, CANDIDATES, axis=1)[:, :CANDIDATES + 1]
            kept = np.take_along_axis(self.others[rows], np.minimum(best, CANDIDATES), axis=1)
            self.others[rows] = np.where(best > CANDIDATES, ids[np.maximum(best - CANDIDATES - 1, 0)], kept)
            self.scores[rows] = np.take_along_axis(scores, best, axis=1)

    def pairs(self) -> pd.DataFrame:
        row, place = np.nonzero((self.scores > -2) & (self.others != self.ids[:, None]))
        return pd.DataFrame({"id": self.ids[row], "other": self.others[row, place]})


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each group's pairs. A group's asking vectors come first, under list -1, and then the lists one after the other."""
    asking, search, current = [], None, None
    for batch in batches:
        for (group, number), rows in batch.groupby(["group", "list"], sort=False):
            if group != current:
                if search:
                    yield search.pairs()
                asking, search, current = [], None, group
            if number < 0:
                asking.append(rows)
            elif asking:
                search = search or Search(pd.concat(asking))
                search.compare(number, rows)
    if search:
        yield search.pairs()


def _candidates(signed: DataFrame, k: int) -> DataFrame:
    """(id, other): for each vector the most similar others by signature.

    The asking vectors are dealt into groups, and every group reads all lists once. So a
    vector is sent once to each group, however many lists are searched.
    """
    n = signed.count()
    if n < 2:
        return signed.select("id", F.col("id").alias("other")).limit(0)
    sample = signed.select("places", "values").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    lists = learn_lists(_whole(sample), n, k)

    def closest(places: pd.Series, values: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"places": places, "values": values})
        near = [lists.nearest(_whole(rows.iloc[i:i + 1024]), lists.searched) for i in range(0, len(rows), 1024)]
        return pd.Series([x for block in near for x in block.astype(np.int32)])

    closest.__annotations__ = {"places": pd.Series, "values": pd.Series, "return": pd.Series}
    placed = save_table(signed.withColumn("lists", F.pandas_udf(closest, "array<int>")("places", "values")),
                        run_folder(signed.sparkSession, "vector-lists"))
    groups = max(min(GROUPS, -(-n // SMALL_GROUP)), -(-n // LARGE_GROUP))
    asking = placed.select(F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), F.lit(-1).alias("list"), "id", "places", "values", "lists")
    held = placed.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.get("lists", 0).alias("list"), "id", "places", "values",
                         F.lit(None).cast("array<int>").alias("lists"))
    dealt = asking.union(held).repartitionById(groups, F.col("group")).sortWithinPartitions("group", "list")
    return dealt.mapInPandas(_search, "id long, other long")


def most_similar(vectors: DataFrame, k: int = 5) -> DataFrame:
    """(id, similar_id, rank, similarity): the k others of greatest cosine above 0, for each of the term_vectors rows.

    Cosines are exact. Neighbours may be missed where they lie outside the lists
    searched, about one in fifty. Of equal vectors only one is indexed, with as
    many ids as a neighbour list can need, so large groups of copies cost no more
    than their rows. Ties go to the lower id.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("terms", "weights").orderBy("id")
    first = vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    groups = first.groupBy("terms", "weights", "norm").agg(F.min("id").cast("long").alias("id"), F.sort_array(F.collect_list("id")).alias("ids"))
    groups = save_table(_signatures(groups), run_folder(spark, "distinct-vectors"))
    pairs = _candidates(groups.select("id", "places", "values"), k).union(groups.select("id", "id"))
    mine = groups.select("id", "terms", "weights", "norm")
    others = groups.select(F.col("id").alias("other"), "ids", F.map_from_arrays("terms", "weights").alias("weight_of"), F.col("norm").alias("other_norm"))
    dot = F.aggregate(F.arrays_zip("terms", "weights"), F.lit(0.0),
                      lambda total, e: total + e["weights"] * F.coalesce(F.element_at("weight_of", e["terms"]), F.lit(0.0)))
    scored = pairs.join(mine, "id").join(others, "other").select("id", (dot / F.col("norm") / F.col("other_norm")).alias("similarity"), "ids")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    listed = scored.where("similarity > 0").select("id", "similarity", F.explode("ids").alias("similar_id"))
    # One more than asked for, as a question may find itself among its equals.
    kept = listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ready = kept.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "similar_id", "similarity"))).alias("found"))
    owner = vectors.select("id", "terms", "weights").join(groups.select(F.col("id").alias("group"), "terms", "weights"), ["terms", "weights"])
    own = owner.select(F.col("id").alias("question"), F.col("group").alias("id")).join(ready, "id")
    return own.select("question", F.posexplode(F.slice(F.filter("found", lambda f: f["similar_id"] != F.col("question")), 1, k)).alias("i", "f")).select(
        F.col("question").alias("id"), F.col("f.similar_id"), (F.col("i") + 1).cast("int").alias("rank"), F.col("f.similarity"))
