"""Starting centres for dense k-means, chosen from the points by their distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.operators import dense

ROUNDS = 5


def _weighted_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int, tries: int = 20, passes: int = 30) -> np.ndarray:
    """The best of several weighted k-means fits to a few candidates, each started by distance."""
    draw, best, least = np.random.default_rng(seed), None, np.inf
    squares = lambda centres: ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(tries):
        chosen = [int(draw.choice(len(points), p=weights / weights.sum()))]
        while len(chosen) < k:
            reach = squares(points[chosen]).min(axis=1) * weights
            chosen.append(int(draw.choice(len(points), p=reach / reach.sum())))
        centres = points[chosen]
        for _ in range(passes):
            member = squares(centres).argmin(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, member, points * weights[:, None])
            n = np.bincount(member, weights, k)
            centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1e-300)[:, None], centres)
        cost = float((squares(centres).min(axis=1) * weights).sum())
        if cost < least and len(np.unique(centres, axis=0)) == k:
            best, least = centres, cost
    return points[chosen] if best is None else best


def seed_by_distance(points: DataFrame, k: int, seed: int = 42, rounds: int = ROUNDS) -> dense.Centres:
    """k different, well-spread starting centres for (point_id, features) rows.

    Every round draws about 2k points at once, the more likely the further they
    are from those drawn so far. The number of passes over the points thus doesn't
    depend on k. What is drawn, some 10k points, is then reduced to k centres,
    each point weighing as much as the points around it. Draws hang on
    point_id, not on the order of rows. Fails if there are fewer than k
    different points.
    """
    if k < 1:
        raise ValueError("k must be positive")
    chance = lambda n: (F.xxhash64(F.lit(seed), F.lit(n), "point_id", "features") / 2.0 ** 64 + 0.5)
    first = points.orderBy(chance(0), "point_id").select("features").first()
    drawn = {tuple(first[0])} if first else set()
    n = 0
    while drawn and (n < rounds or len(drawn) < k):
        n += 1
        centres = list(enumerate(sorted(drawn)))
        apart = points.withColumn("_d", dense._nearest(F.col("features"), centres)["d"])
        cost = apart.agg(F.sum("_d")).first()[0]
        if not cost:
            break
        rows = apart.where(chance(n) < F.lit(2.0 * k / cost) * F.col("_d")).select("features").distinct().collect()
        drawn |= {tuple(r[0]) for r in rows}
    if len(drawn) < k:
        raise ValueError(f"{k} centres need {k} different points, but there are only {len(drawn)}")
    centres = list(enumerate(sorted(drawn)))
    near = dense.assign_euclidean(points, centres, keep=()).groupBy("cluster_id").count().collect()
    weights = np.zeros(len(centres))
    for cluster, count in near:
        weights[cluster] = count
    best = _weighted_centres(np.array([c for _, c in centres]), weights, k, seed)
    return [(i, [float(x) for x in c]) for i, c in enumerate(best[np.lexsort(best.T[::-1])])]
