"""The cosine k-means loop over long-form sparse vectors.

The vectors are hash-partitioned by document once and kept (memory, then disk)
with their norms, so every pass joins the broadcast centroids inside those
partitions. Each pass's centroids are written to the iteration history and read
back, which cuts the lineage, and only a yes/no on convergence reaches the
driver. A run that stops can be started again on the same history and resumes
after the last stored pass with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from quizlens.operators.cosine import assign_cosine, centroids_equal, update_sparse_centroids
from quizlens.operators.sparse import vector_norms
from quizlens.sources.history import IterationHistory


@dataclass
class PreparedVectors:
    long: DataFrame
    norms: DataFrame
    doc_col: str
    key_col: str

    def release(self) -> None:
        self.norms.unpersist()
        self.long.unpersist()


def prepare_vectors(long: DataFrame, doc_col: str = "doc_id", key_col: str = "term_id") -> PreparedVectors:
    """Partition long-form vectors by document and keep them with their norms.

    Both are materialized at once, so the plans of every pass see their hash
    partitioning on the document and need no further exchange of the vectors.
    Kept blocks lost with an executor are recomputed from the source.
    """
    by_doc = long.select(doc_col, key_col, "weight").repartition(doc_col).persist(StorageLevel.MEMORY_AND_DISK)
    by_doc.count()
    norms = vector_norms(by_doc, doc_col).persist(StorageLevel.MEMORY_AND_DISK)
    norms.count()
    return PreparedVectors(by_doc, norms, doc_col, key_col)


def assign(vectors: PreparedVectors, centroids: DataFrame) -> DataFrame:
    """(doc, cluster_id) of every document against stored centroids."""
    return assign_cosine(vectors.long, vectors.norms, centroids, vectors.doc_col, vectors.key_col)


@dataclass
class CosineFit:
    centroids: DataFrame
    passes: int
    history: IterationHistory


def fit_cosine_kmeans(vectors: PreparedVectors, seeds: DataFrame | None, history: IterationHistory,
                      max_passes: int = 6) -> CosineFit:
    """Run passes until two successive passes give equal centroids or max_passes have run.

    Iteration 0 of the history holds the seeds, iteration p the centroids of
    pass p. The first pass is never compared with the seeds. A history that has
    its iteration 0 needs no seeds.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    if 0 not in history.iterations():
        history.write(0, seeds)
    done = history.iterations()
    passes = done[-1]
    current = history.read(passes)
    previous = history.read(passes - 1) if passes >= 1 else None

    def finished() -> bool:
        if passes < 1:
            return False
        if passes >= max_passes:
            return True
        return passes >= 2 and centroids_equal(previous, current, vectors.key_col)

    while not finished():
        labels = assign(vectors, current).persist(StorageLevel.MEMORY_AND_DISK)
        updated = update_sparse_centroids(vectors.long, labels, vectors.doc_col, vectors.key_col)
        passes += 1
        previous, current = current, history.write(passes, updated)
        labels.unpersist()
    return CosineFit(current, passes, history)
