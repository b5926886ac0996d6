"""Euclidean k-means over dense point lines, and the jobs around it.

A pass assigns every point to its nearest current centre, computes the new
centres and their total squared movement. If the movement is below the
threshold, or the pass is the last allowed, the run stops and keeps the
current centres (the ones that went into that pass); otherwise the new centres
become current. Every promoted centre set is stored as an iteration of the
centre history and as the current centre file (the previous one kept beside
it), so a stopped run resumes from the stored current centres.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.operators import dense
from quizlens.operators.seeding import seed_by_distance
from quizlens.sources import text
from quizlens.sources.history import IterationHistory

THRESHOLD = 0.01
MAX_PASSES = 10


@dataclass
class DenseFit:
    center: dense.Centres
    next_center: dense.Centres
    passes: int
    shift: float

    def frame(self, spark: SparkSession) -> DataFrame:
        nxt = dict(self.next_center)
        rows = [(cid, c, nxt[cid], self.passes, self.shift) for cid, c in self.center]
        schema = ("cluster_id int, center array<double>, next_center array<double>, passes int, shift double")
        return spark.createDataFrame(rows, schema)


def _write_centre_files(history: IterationHistory, folder: str, iteration: int) -> None:
    """Write the stored centres of an iteration, and of the one before, as text files."""
    fields = ["cluster_id", "coords"]
    if iteration > 0:
        previous = dense.centre_fields(history.read(iteration - 1))
        text.write_lines(previous, f"{folder}/previous_centres", fields, mode="overwrite")
    text.write_lines(dense.centre_fields(history.read(iteration)), f"{folder}/current_centres", fields, mode="overwrite")


def fit_dense_kmeans(points: DataFrame, start: dense.Centres, folder: str, threshold: float = THRESHOLD,
                     max_passes: int = MAX_PASSES) -> DenseFit:
    """Run Euclidean k-means passes from `start`, storing state under `folder`.

    `points` holds `features`; it is kept (memory, then disk) for the passes.
    Starting again on the same folder resumes after the last stored pass. The last
    two sets of centres are written as text files once the run ends.
    """
    spark = points.sparkSession
    dim = len(start[0][1])
    history = IterationHistory(spark, f"{folder}/centre_history")
    stored = history.iterations()
    if not stored:
        history.write(0, dense.centres_frame(spark, start))
        stored = [0]
    done = stored[-1]
    current = dense.collect_centres(history.read(done))
    kept = points.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            pass_no = done + 1
            assigned = kept.select("features", dense.nearest_centre(F.col("features"), current).alias("cluster_id"))
            new = dense.collect_centres(dense.update_dense_centroids(assigned, current, dim))
            shift = dense.shift_between(current, new)
            if shift < threshold or pass_no >= max_passes:
                _write_centre_files(history, folder, done)
                return DenseFit(current, new, pass_no, shift)
            history.write(pass_no, dense.centres_frame(spark, new))
            done, current = pass_no, new
    finally:
        kept.unpersist()


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dense.Centres, DataFrame]:
    centre_table = dense.read_dense_centroids(text.read_table(spark, data_dir, "point_centroids"))
    start = dense.collect_centres(centre_table)
    lines = text.read_table(spark, data_dir, "point_lines")
    return lines, start, centre_table


def read_dense_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point_id, features) of the clean point lines; other lines stored aside with a reason."""
    lines, start, _ = _inputs(spark, data_dir)
    dim = len(start[0][1])
    out = run_folder(spark, "read_dense_points")
    dense.rejected_points(lines, dim).write.parquet(f"{out}/rejected_points")
    return dense.read_dense_points(lines, dim)


def read_dense_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster_id, center) of the stored starting centres, checked."""
    return dense.read_dense_centroids(text.read_table(spark, data_dir, "point_centroids"))


def assign_euclidean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point's nearest starting centre."""
    lines, start, _ = _inputs(spark, data_dir)
    return dense.assign_euclidean(dense.read_dense_points(lines, len(start[0][1])), start)


def update_dense_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres after one pass from the starting centres."""
    lines, start, _ = _inputs(spark, data_dir)
    dim = len(start[0][1])
    points = dense.read_dense_points(lines, dim)
    assigned = points.select("features", dense.nearest_centre(F.col("features"), start).alias("cluster_id"))
    return dense.update_dense_centroids(assigned, start, dim)


def centroid_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of the centres in the first pass, and whether it is below 0.01."""
    lines, start, centre_table = _inputs(spark, data_dir)
    dim = len(start[0][1])
    points = dense.read_dense_points(lines, dim)
    assigned = points.select("features", dense.nearest_centre(F.col("features"), start).alias("cluster_id"))
    new = dense.update_dense_centroids(assigned, start, dim)
    return dense.centroid_shift(centre_table, new, THRESHOLD)


def _fit(spark: SparkSession, data_dir: str, folder: str, threshold: float = THRESHOLD,
         max_passes: int = MAX_PASSES) -> tuple[DataFrame, DenseFit]:
    lines, start, _ = _inputs(spark, data_dir)
    points = dense.read_dense_points(lines, len(start[0][1]))
    return points, fit_dense_kmeans(points, start, folder, threshold, max_passes)


def fit_dense_kmeans_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, threshold: float = THRESHOLD,
                         max_passes: int = MAX_PASSES) -> DataFrame:
    """Fitted centres: those that went into the last pass, those it computed, passes and shift.

    With a state_dir, a job started again resumes from the centres stored there.
    """
    out = run_folder(spark, "fit_dense_kmeans")
    _, fit = _fit(spark, data_dir, state_dir or out, threshold, max_passes)
    return text.save_table(fit.frame(spark), f"{out}/fit")


def cluster_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point's label after fitting; writes 'cluster_id TAB line' lines."""
    out = run_folder(spark, "cluster_points")
    lines, start, _ = _inputs(spark, data_dir)
    dim = len(start[0][1])
    points = dense.check_points(lines, dim).where(F.col("reason").isNull())
    fit = fit_dense_kmeans(points, start, out, THRESHOLD, MAX_PASSES)
    labelled = text.save_table(
        dense.assign_euclidean(points, fit.center, keep=("point_id", "line")), f"{out}/labels.parquet"
    )
    text.write_lines(labelled, f"{out}/labels", ["cluster_id", "line"], mode="overwrite")
    return labelled.select("point_id", "cluster_id")


def dense_cluster_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances of the fitted clustering."""
    out = run_folder(spark, "dense_cluster_cost")
    points, fit = _fit(spark, data_dir, out)
    return dense.cluster_cost(points, fit.center)


def export_dense_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted centres as 'id TAB x1 x2 ...' lines, written as the current centre file."""
    out = run_folder(spark, "export_dense_centroids")
    _, fit = _fit(spark, data_dir, out)
    frame = dense.centres_frame(spark, fit.center)
    text.write_lines(dense.centre_fields(frame), f"{out}/centres", ["cluster_id", "coords"], mode="overwrite")
    return dense.centre_lines(frame)


def rejected_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point_id, line, reason) of the point lines that are not clean points."""
    lines, start, _ = _inputs(spark, data_dir)
    return dense.rejected_points(lines, len(start[0][1]))


def seed_by_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many starting centres as the stored ones, chosen from the points by distance."""
    lines, start, _ = _inputs(spark, data_dir)
    points = dense.read_dense_points(lines, len(start[0][1])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return dense.centres_frame(spark, seed_by_distance(points, len(start)))
    finally:
        points.unpersist()
