"""Dense points and Euclidean k-means on small inputs and against a brute-force loop."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizlens.operators import dense
from quizlens.plans.dense_jobs import fit_dense_kmeans
from quizlens.sources import text
from tests.helpers import rows_of


def _points(spark, coords):
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(coords)],
                                 "point_id bigint, features array<double>")


POINTS = [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)]
START = [(0, [0.0, 0.0]), (1, [10.0, 0.0])]


def test_assign_update_and_shift(spark):
    points = _points(spark, POINTS)
    labels = rows_of(dense.assign_euclidean(points, START))
    assert [c for _, c in labels] == [0, 0, 1, 1, 0]
    assigned = points.select("features", dense.nearest_centre(F.col("features"), START).alias("cluster_id"))
    new = dense.collect_centres(dense.update_dense_centroids(assigned, START + [(2, [99.0, 99.0])], 2))
    assert new[0][1] == pytest.approx([5 / 3, 1.0]) and new[1][1] == [10.0, 1.0] and new[2][1] == [99.0, 99.0]
    shift = dense.centroid_shift(dense.centres_frame(spark, START), dense.centres_frame(spark, new[:2]), 0.01).first()
    assert shift["shift"] == pytest.approx(43 / 9) and shift["converged"] is False


@pytest.mark.parametrize("threshold,passes", [(0.01, 2), (0.0, 10)])
def test_fit_stops_on_threshold_or_pass_limit(spark, scratch, threshold, passes):
    fit = fit_dense_kmeans(_points(spark, POINTS), START, f"{scratch}/fit", threshold, 10)
    assert fit.passes == passes


def test_labels_use_the_centres_of_the_last_pass(spark, scratch):
    points = _points(spark, [(0,), (2,), (10,)])
    fit = fit_dense_kmeans(points, [(0, [0.0]), (1, [2.0])], f"{scratch}/fit", 100.0, 10)
    assert fit.passes == 1 and fit.shift == pytest.approx(16.0)
    assert [c for _, c in rows_of(dense.assign_euclidean(points, fit.center))] == [0, 1, 1]
    assert [c for _, c in rows_of(dense.assign_euclidean(points, fit.next_center))] == [0, 0, 1]


def test_point_lines_are_checked(spark):
    # Point lines made up for the test, most deliberately malformed.
    lines = spark.createDataFrame(
        [(1, "1 2"), (2, ""), (3, "1  2"), (4, "1 2 "), (5, "1\t2"), (6, "1"), (7, "NaN 1"), (8, "1e2 -3.5")],
        "point_id bigint, line string")
    assert rows_of(dense.read_dense_points(lines, 2)) == [(1, (1.0, 2.0)), (8, (100.0, -3.5))]
    reasons = dict(rows_of(dense.rejected_points(lines, 2), ["point_id", "reason"]))
    assert set(reasons) == {2, 3, 4, 5, 6, 7}


def test_centre_file_checks_and_round_trip(spark):
    good = spark.createDataFrame([("0\t0.1 2",), ("1 3 4",)], "line string")
    centres = dense.read_dense_centroids(good)
    assert rows_of(centres) == [(0, (0.1, 2.0)), (1, (3.0, 4.0))]
    lines = dense.centre_lines(centres).select(F.col("value").alias("line"))
    assert rows_of(dense.read_dense_centroids(lines)) == rows_of(centres)
    for bad in (["0\t1 2", "0\t3 4"], ["0\t1 2", "1\t3"], ["0\tx 2"], ["0\tNaN 1"]):
        with pytest.raises(ValueError):
            dense.read_dense_centroids(spark.createDataFrame([(b,) for b in bad], "line string"))


def _lloyd(points, centres, threshold, max_passes):
    ids = [c for c, _ in centres]
    current = np.array([v for _, v in centres])
    for p in range(1, max_passes + 1):
        d = ((points[:, None, :] - current[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        new = current.copy()
        for j in range(len(ids)):
            if (labels == j).any():
                new[j] = points[labels == j].mean(axis=0)
        shift = ((new - current) ** 2).sum()
        if shift < threshold or p == max_passes:
            return current, new, p, shift, [ids[j] for j in labels]
        current = new


def test_fit_matches_brute_force(spark, data_root, scratch):
    sf = f"{data_root}/sf0.01"
    lines = text.read_table(spark, sf, "point_lines")
    start = dense.collect_centres(dense.read_dense_centroids(text.read_table(spark, sf, "point_centroids")))
    points = dense.read_dense_points(lines, 8)
    fit = fit_dense_kmeans(points, start, f"{scratch}/fit", 0.01, 10)
    rows = sorted((r.point_id, r.features) for r in points.collect())
    center, new, passes, shift, labels = _lloyd(np.array([f for _, f in rows]), start, 0.01, 10)
    assert fit.passes == passes and fit.shift == pytest.approx(shift, rel=1e-6)
    assert np.allclose(np.array([c for _, c in fit.center]), center)
    got = dict(rows_of(dense.assign_euclidean(points, fit.center)))
    assert [got[pid] for pid, _ in rows] == labels
    # Resuming on the same folder gives the same result.
    again = fit_dense_kmeans(points, start, f"{scratch}/fit", 0.01, 10)
    assert again.passes == fit.passes and again.center == fit.center


def test_many_centres_are_assigned_exactly(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(400, 20))
    cents = rng.normal(size=(300, 20))
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(cents)]
    points = _points(spark, pts.tolist())
    labels = dict(rows_of(dense.assign_euclidean(points, centres)))
    got = [labels[i] for i in range(len(pts))]
    want = (((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)).argmin(axis=1).tolist()
    assert got == want
    cost = dense.cluster_cost(points, centres).first()
    assert cost["cost"] == pytest.approx(((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum())
