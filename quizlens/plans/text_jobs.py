"""Text and vector jobs over a folder of tables (text_lines, term_weights, dictionary).

Word counts and TF-IDF start from raw text lines; the vector jobs start from
stored 'term@doc' weights and a term dictionary, build sparse document vectors
and move them between their table and text forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.config import run_folder
from quizlens.functions.strings import format_rounded
from quizlens.operators import sparse
from quizlens.operators import text as textops
from quizlens.sources import text


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.read_table(spark, data_dir, "text_lines")


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, doc_id, position, word) for every token of the text."""
    return textops.tokenize(text_lines(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token; writes 'word TAB n' lines."""
    out = run_folder(spark, "word_count")
    counts = text.save_table(textops.word_count(text_lines(spark, data_dir)), f"{out}/word_count.parquet")
    text.write_pairs(counts, f"{out}/counts", "word", "n")
    return counts


def approx_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens, within 2% of the exact count."""
    return textops.approx_vocabulary_size(text_lines(spark, data_dir))


def tf_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every (document, term) pair of the text."""
    return textops.tf_idf(text_lines(spark, data_dir))


def build_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token numbered from 0 in UTF-8 byte order."""
    words = textops.tokenize(text_lines(spark, data_dir), keep=()).select(F.col("word").alias("term"))
    return textops.build_dictionary(words)


# ---------------------------------------------------------------- stored weights


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.read_table(spark, data_dir, "term_weights")


def dictionary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The dictionary table, checked for repeated terms, and its row count."""
    table = text.read_table(spark, data_dir, "dictionary")
    return table, sparse.validate_dictionary(table)


def encoded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term_id, weight) long-form document vectors, repeated entries summed."""
    table, _ = dictionary(spark, data_dir)
    encoded = sparse.encode_terms(sparse.parse_term_weights(weights(spark, data_dir)), table)
    return sparse.sum_entries(encoded)


def doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, vector) map-form document vectors."""
    return sparse.to_map(encoded_vectors(spark, data_dir))


def read_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary unchanged; fails if a term has two indexes."""
    table, _ = dictionary(spark, data_dir)
    return table


def read_weight_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weight rows as raw text (key, value)."""
    return sparse.weight_pairs(weights(spark, data_dir))


def parse_term_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (doc_id, term, weight) rows; unusable rows are stored aside with a reason."""
    out = run_folder(spark, "parse_term_weights")
    sparse.rejected_term_weights(weights(spark, data_dir)).write.parquet(f"{out}/rejected_weights.parquet")
    return sparse.parse_term_weights(weights(spark, data_dir))


def encode_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term_id, weight) for every parsed row whose term is in the dictionary."""
    table, _ = dictionary(spark, data_dir)
    return sparse.encode_terms(sparse.parse_term_weights(weights(spark, data_dir)), table)


def unknown_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted terms missing from the dictionary, with their row and document counts."""
    table = text.read_table(spark, data_dir, "dictionary")
    return sparse.unknown_terms(sparse.parse_term_weights(weights(spark, data_dir)), table)


def distinct_doc_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with at least one usable weight row."""
    return sparse.distinct_doc_ids(sparse.parse_term_weights(weights(spark, data_dir)))


def build_doc_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document vectors as maps; writes them as a keyed table."""
    out = run_folder(spark, "build_doc_vectors")
    return text.save_table(doc_vectors(spark, data_dir), f"{out}/doc_vectors.parquet", "overwrite")


def vector_norms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of every document vector."""
    return sparse.vector_norms(encoded_vectors(spark, data_dir))


def export_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document vectors as 'index:weight/' text rows keyed by document."""
    return sparse.export_vectors(doc_vectors(spark, data_dir))


def import_sparse_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported vector text read back into maps; unreadable rows are stored aside."""
    out = run_folder(spark, "import_sparse_vectors")
    exported = text.save_table(export_vectors_job(spark, data_dir), f"{out}/exported.parquet")
    sparse.rejected_vector_text(exported).write.parquet(f"{out}/rejected_vectors.parquet")
    return sparse.import_sparse_vectors(exported)


def write_vector_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store vectors as a keyed (key, value) table, replacing any earlier version."""
    out = run_folder(spark, "write_vector_table")
    rows = sparse.export_vectors(doc_vectors(spark, data_dir)).select(
        F.col("key").cast("bigint").alias("key"), "value"
    )
    return write_vector_table(rows, f"{out}/vectors")


def write_vector_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the keyed vector table at path with rows and return it read back."""
    return text.save_table(rows, path, "overwrite")


def export_centroids(centroids_long: DataFrame) -> DataFrame:
    """(key, value) centroid text: weights with at most 8 decimals, no exponent."""
    return sparse.export_vectors(sparse.to_map(centroids_long, "cluster_id"), "cluster_id", format_rounded)


def rejected_term_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entry, raw_weight, reason) of the stored weight rows that cannot be used."""
    return sparse.rejected_term_weights(weights(spark, data_dir))


def unknown_term_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the share of weight rows and weight mass on terms missing from the dictionary."""
    table, _ = dictionary(spark, data_dir)
    return sparse.unknown_term_share(sparse.parse_term_weights(weights(spark, data_dir)), table)
