"""Cosine clustering jobs over a folder of tables.

The vector-building job turns stored weights and the dictionary into document
vectors and seeded centroids; the fitting job iterates cosine k-means; the
labelling job assigns every document to its newest centroid. cluster_texts
runs the whole chain from raw text lines, producing the weights and the
dictionary itself.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.operators import cosine, exam, neighbours, sparse, term_vectors
from quizlens.operators import text as textops
from quizlens.plans import exam_jobs, text_jobs
from quizlens.plans.cosine_kmeans import assign, fit_cosine_kmeans, prepare_vectors
from quizlens.sources import text
from quizlens.sources.history import IterationHistory

K = 20
SEED = 42
MAX_PASSES = 6


def _seeds(spark: SparkSession, data_dir: str, long: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """(cluster_id, term_id, weight) initial centroids from the sampled documents."""
    parsed = sparse.parse_term_weights(text_jobs.weights(spark, data_dir))
    seed_ids = cosine.sample_seed_ids(sparse.distinct_doc_ids(parsed), k, seed)
    numbered = cosine.number_seeds(spark, seed_ids, long)
    return cosine.seed_centroids(long, numbered)


def sample_seed_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 20 document ids chosen reproducibly with seed 42."""
    parsed = sparse.parse_term_weights(text_jobs.weights(spark, data_dir))
    return cosine.sample_seed_ids(sparse.distinct_doc_ids(parsed), K, SEED)


def seed_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster_id, doc_id, vector): the sampled documents' vectors, numbered by doc_id."""
    parsed = sparse.parse_term_weights(text_jobs.weights(spark, data_dir))
    seed_ids = cosine.sample_seed_ids(sparse.distinct_doc_ids(parsed), K, SEED)
    vectors = text_jobs.doc_vectors(spark, data_dir)
    numbered = cosine.number_seeds(spark, seed_ids, vectors)
    return vectors.join(F.broadcast(numbered), "doc_id").select("cluster_id", "doc_id", "vector")


def vectorize_documents(spark: SparkSession, data_dir: str, out: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Build and store document vectors and the initial centroids.

    Checks the dictionary and samples the seeds before writing anything, so a
    repeated term or k above the number of candidates fails cleanly. Writes the
    unusable weight rows, the unknown terms, the document vectors (replacing an
    older table) and the initial centroids.
    """
    table, size = text_jobs.dictionary(spark, data_dir)
    checked = sparse.check_term_weights(text_jobs.weights(spark, data_dir))
    # Kept for the four uses below; raw text stays only on unusable rows.
    slim = checked.select(
        "doc_id", "term", "weight", "reason",
        F.when(F.col("reason").isNotNull(), F.col("entry")).alias("entry"),
        F.when(F.col("reason").isNotNull(), F.col("raw_weight")).alias("raw_weight"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    parsed = slim.where(F.col("reason").isNull()).select("doc_id", "term", "weight")
    seed_ids = cosine.sample_seed_ids(sparse.distinct_doc_ids(parsed), k, seed)

    slim.where(F.col("reason").isNotNull()).select("entry", "raw_weight", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejected_weights")
    sparse.unknown_terms(parsed, table).write.mode("overwrite").parquet(f"{out}/unknown_terms")
    long = sparse.sum_entries(sparse.encode_terms(parsed, table))
    vectors = text.save_table(sparse.to_map(long), f"{out}/doc_vectors", "overwrite")
    slim.unpersist()
    numbered = cosine.number_seeds(spark, seed_ids, vectors)
    seeds = vectors.join(F.broadcast(numbered), "doc_id").select("cluster_id", "doc_id", "vector")
    seeds.write.mode("overwrite").parquet(f"{out}/initial_centroids")
    return vectors


def vectorize_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document vectors (k = 20, seed 42 for the initial centroids written beside them)."""
    return vectorize_documents(spark, data_dir, run_folder(spark, "vectorize_documents"))


def assign_cosine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's most similar seed centroid."""
    out = run_folder(spark, "assign_cosine")
    vectors = prepare_vectors(text_jobs.encoded_vectors(spark, data_dir))
    seeds = text.save_table(_seeds(spark, data_dir, vectors.long), f"{out}/seeds")
    labels = text.save_table(assign(vectors, seeds), f"{out}/labels")
    vectors.release()
    return labels


def update_sparse_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids after one pass from the seeds: pruned, rounded member means."""
    out = run_folder(spark, "update_sparse_centroids")
    vectors = prepare_vectors(text_jobs.encoded_vectors(spark, data_dir))
    seeds = text.save_table(_seeds(spark, data_dir, vectors.long), f"{out}/seeds")
    updated = text.save_table(cosine.update_sparse_centroids(vectors.long, assign(vectors, seeds)), f"{out}/pass1")
    vectors.release()
    return updated


def changed_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that differ between the seeds and the first pass's centroids."""
    out = run_folder(spark, "changed_centroids")
    vectors = prepare_vectors(text_jobs.encoded_vectors(spark, data_dir))
    seeds = text.save_table(_seeds(spark, data_dir, vectors.long), f"{out}/seeds")
    updated = text.save_table(cosine.update_sparse_centroids(vectors.long, assign(vectors, seeds)), f"{out}/pass1")
    vectors.release()
    return cosine.changed_centroids(seeds, updated)


def _fit(spark: SparkSession, data_dir: str, folder: str, k: int = K, seed: int = SEED, max_passes: int = MAX_PASSES):
    """The vectors and their fit, with its history under `folder`; a fit begun there goes on after its last pass."""
    vectors = prepare_vectors(text_jobs.encoded_vectors(spark, data_dir))
    history = IterationHistory(spark, f"{folder}/centroid_history")
    seeds = None if 0 in history.iterations() else _seeds(spark, data_dir, vectors.long, k, seed)
    return vectors, fit_cosine_kmeans(vectors, seeds, history, max_passes)


def fit_cosine_kmeans_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, k: int = K, seed: int = SEED,
                          max_passes: int = MAX_PASSES) -> DataFrame:
    """Final centroids of cosine k-means with the number of passes run.

    With a state_dir, a job started again resumes after the last stored pass.
    Use one for each set of tables, k and seed.
    """
    out = run_folder(spark, "fit_cosine_kmeans")
    vectors, fit = _fit(spark, data_dir, state_dir or out, k, seed, max_passes)
    final = fit.centroids.select("cluster_id", "term_id", "weight", F.lit(fit.passes).alias("passes"))
    stored = text.save_table(final, f"{out}/final_centroids", "overwrite")
    text.write_pairs(text_jobs.export_centroids(stored), f"{out}/final_centroids_text", "key", "value", "overwrite")
    vectors.release()
    return stored


def save_centroid_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every iteration's centroids of a cosine k-means run, read back from the history."""
    out = run_folder(spark, "save_centroid_history")
    vectors, fit = _fit(spark, data_dir, out)
    vectors.release()
    return fit.history.read_all().select("iteration", "cluster_id", "term_id", "weight")


def cluster_documents_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, k: int = K, seed: int = SEED,
                          max_passes: int = MAX_PASSES) -> DataFrame:
    """Every document's label against the fitted centroids; writes the labels table.

    The fit resumes from state_dir, as in fit_cosine_kmeans_job.
    """
    out = run_folder(spark, "cluster_documents")
    vectors, fit = _fit(spark, data_dir, state_dir or out, k, seed, max_passes)
    labels = text.save_table(assign(vectors, fit.centroids), f"{out}/labels", "overwrite")
    vectors.release()
    return labels


def cluster_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster_id, documents): members of each fitted cosine cluster, to spot empty or dominant ones."""
    out = run_folder(spark, "cluster_sizes")
    vectors, fit = _fit(spark, data_dir, out)
    labels = text.save_table(assign(vectors, fit.centroids), f"{out}/labels", "overwrite")
    vectors.release()
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("documents"))


def compare_cluster_counts_job(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """(k, passes, clusters, mean_similarity): a fit for each number of clusters, to choose k.

    mean_similarity is that of the documents with the centroids they are labelled with.
    """
    out = run_folder(spark, "compare_cluster_counts")
    vectors = prepare_vectors(text_jobs.encoded_vectors(spark, data_dir))
    for k in counts:
        seeds = _seeds(spark, data_dir, vectors.long, k)
        fit = fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{out}/k={k}/centroid_history"), MAX_PASSES)
        summary = cosine.nearest_centroids(vectors.long, vectors.norms, fit.centroids).agg(
            F.count_distinct("cluster_id").cast("int").alias("clusters"), F.avg("similarity").alias("mean_similarity"))
        summary.select(F.lit(k).alias("k"), F.lit(fit.passes).alias("passes"), "clusters", "mean_similarity") \
            .write.mode("append").parquet(f"{out}/summary")
    vectors.release()
    return spark.read.parquet(f"{out}/summary")


def cluster_keywords(centroids: DataFrame, dictionary: DataFrame, n: int = 10) -> DataFrame:
    """(cluster_id, rank, term, weight): the n weightiest terms of each centroid, ties by term."""
    terms = dictionary.groupBy("term_id").agg(F.min("term").alias("term"))
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.col("weight").desc(), "term"))
    ranked = centroids.join(terms, "term_id").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= n).select("cluster_id", "rank", "term", "weight")


def cluster_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten weightiest terms of each fitted cluster."""
    return cluster_keywords(fit_cosine_kmeans_job(spark, data_dir), text_jobs.dictionary(spark, data_dir)[0])


def cluster_texts(spark: SparkSession, lines: DataFrame, out: str, k: int = K, seed: int = SEED,
                  max_passes: int = MAX_PASSES, whole: bool = False) -> DataFrame:
    """(doc_id, cluster_id) for every document with a token, from raw text lines or arrays of tokens (`whole`: see tf_idf).

    Writes the weight table, the dictionary, the document vectors, the
    centroid history and the labels under `out`.
    """
    weights = text.save_table(textops.tf_idf(lines, whole=whole), f"{out}/weights")
    dictionary = text.save_table(textops.build_dictionary(weights.select("term")), f"{out}/dictionary")
    # The dictionary grows with the text, so the join is left to adaptive execution.
    long = weights.join(dictionary, "term").select("doc_id", "term_id", "weight")
    vectors_long = text.save_table(long, f"{out}/doc_vectors")
    vectors = prepare_vectors(vectors_long)
    # The kept norms hold one row per document: the candidates.
    seed_ids = cosine.sample_seed_ids(vectors.norms, k, seed)
    numbered = cosine.number_seeds(spark, seed_ids, vectors_long)
    seeds = cosine.seed_centroids(vectors.long, numbered)
    fit = fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{out}/centroid_history"), max_passes)
    labels = text.save_table(assign(vectors, fit.centroids), f"{out}/labels", "overwrite")
    vectors.release()
    return labels


def cluster_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine cluster labels per document, starting from raw text lines."""
    return cluster_texts(spark, text_jobs.text_lines(spark, data_dir), run_folder(spark, "cluster_texts"))


def cluster_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, cluster_id): the banked questions grouped by the wording of their latest content."""
    lists = exam_jobs.question_term_lists(spark, data_dir).select(F.col("id").alias("doc_id"), F.col("terms").alias("value"))
    labels = cluster_texts(spark, lists, run_folder(spark, "cluster_questions"), whole=True)
    return labels.select(F.col("doc_id").alias("id"), "cluster_id")


# ---------------------------------------------------------------- term-keyed vectors


def _term_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.read_table(spark, data_dir, "term_vectors")


def read_term_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster_id, term, weight) of the stored term-keyed centroids; bad pieces stored aside."""
    out = run_folder(spark, "read_term_centroids")
    table = text.read_table(spark, data_dir, "term_centroids")
    term_vectors.rejected_term_centroid_pieces(table).write.parquet(f"{out}/rejected_pieces")
    return term_vectors.read_term_centroids(table)


def import_term_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, id, term, weight) of the question vector lines; bad lines stored aside."""
    out = run_folder(spark, "import_term_vectors")
    lines = _term_vector_lines(spark, data_dir)
    term_vectors.rejected_term_vector_lines(lines).write.parquet(f"{out}/rejected_lines")
    return term_vectors.import_term_vectors(lines)


def assign_term_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted question vector line's most similar term-keyed centroid.

    Writes 'id TAB cluster_id' lines.
    """
    out = run_folder(spark, "assign_term_vectors")
    lines = _term_vector_lines(spark, data_dir)
    centroids = text.save_table(
        term_vectors.read_term_centroids(text.read_table(spark, data_dir, "term_centroids")), f"{out}/centroids"
    )
    long = term_vectors.import_term_vectors(lines).select(F.col("line_id").alias("doc_id"), "term", "weight")
    by_line = long.repartition("doc_id")
    accepted = term_vectors.accepted_term_vector_lines(lines)
    # Every accepted line is labelled; a line without terms has norm 0.
    norms = accepted.select(F.col("line_id").alias("doc_id")).join(
        sparse.vector_norms(by_line), "doc_id", "left"
    ).select("doc_id", F.coalesce("norm", F.lit(0.0)).alias("norm"))
    labels = cosine.assign_cosine(by_line, norms, centroids, key_col="term")
    result = accepted.join(labels.withColumnRenamed("doc_id", "line_id"), "line_id").select("line_id", "id", "cluster_id")
    stored = text.save_table(result, f"{out}/labels.parquet")
    text.write_pairs(stored, f"{out}/labels", "id", "cluster_id")
    return stored


def cluster_topic_profile(labels: DataFrame, topics: DataFrame) -> DataFrame:
    """(cluster_id, topic, questions, share): the topics of the questions in each cluster.

    A question counts once in every cluster that one of its lines is labelled
    with, under a null topic if it has none.
    """
    members = labels.select("cluster_id", "id").distinct()
    counted = members.join(topics, "id", "left").groupBy("cluster_id", "topic").agg(F.count(F.lit(1)).alias("questions"))
    share = F.col("questions") / F.sum("questions").over(Window.partitionBy("cluster_id"))
    return counted.withColumn("share", share)


def cluster_topic_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics each cluster of question vectors stands for."""
    topics = exam.question_topics(exam.extract_topics(exam_jobs.bank_pieces(spark, data_dir)))
    return cluster_topic_profile(assign_term_vectors_job(spark, data_dir), topics)


def similar_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar other questions of each, to practise after a mistake."""
    entries = term_vectors.import_term_vectors(text.read_table(spark, data_dir, "term_vectors"))
    vectors = text.save_table(neighbours.term_vectors(entries), run_folder(spark, "question-vectors"))
    return neighbours.most_similar(vectors)
