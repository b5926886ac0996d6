"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file reads the raw tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

from quizlens.plans.sql import cosine, cosine_fit, dense_fit, exam, more

# Reference SQL file for each job that has one.
REFERENCE_SQL = {
    "extract_question_ids": "question_ids.sql",
    "count_mistakes": "mistake_counts.sql",
    "word_count": "word_counts.sql",
    "tokenize": "tokens.sql",
    "tf_idf": "tf_idf.sql",
    "build_dictionary": "dictionary.sql",
    "encode_terms": "encoded_weights.sql",
    "unknown_terms": "unknown_terms.sql",
    "read_dense_points": "dense_points.sql",
    "assign_euclidean": "nearest_centres.sql",
    "distinct_doc_ids": "candidate_docs.sql",
    "read_term_centroids": "term_centroids.sql",
    "import_term_vectors": "term_vector_entries.sql",
    "read_dense_centroids": "dense_centres.sql",
    "update_dense_centroids": "first_pass_centres.sql",
}


# Reference SQL held as constants, for the jobs that share one CTE.
REFERENCE_CONSTANTS = {
    "split_question_records": exam.SPLIT_QUESTION_RECORDS,
    "parse_questions": exam.PARSE_QUESTIONS,
    "reject_questions": exam.REJECT_QUESTIONS,
    "rejected_content_records": exam.REJECTED_CONTENT_RECORDS,
    "extract_topics": exam.EXTRACT_TOPICS,
    "question_topics": exam.QUESTION_TOPICS,
    "question_content": exam.QUESTION_CONTENT,
    "mistake_report": exam.MISTAKE_REPORT,
    "topic_mistake_totals": exam.TOPIC_MISTAKE_TOTALS,
    "topic_index": exam.TOPIC_INDEX,
    "union_pairs": exam.UNION_PAIRS,
    "associate": exam.ASSOCIATE,
    "daily_mistakes": exam.DAILY_MISTAKES,
    "top_missed_questions": exam.TOP_MISSED_QUESTIONS,
    "assign_cosine": cosine.ASSIGN_COSINE,
    "update_sparse_centroids": cosine.UPDATE_SPARSE_CENTROIDS,
    "changed_centroids": cosine.CHANGED_CENTROIDS,
    "fit_cosine_kmeans": cosine_fit.FIT_COSINE_KMEANS,
    "cluster_documents": cosine_fit.CLUSTER_DOCUMENTS,
    "save_centroid_history": cosine_fit.SAVE_CENTROID_HISTORY,
    "fit_dense_kmeans": dense_fit.FIT_DENSE_KMEANS,
    "cluster_points": dense_fit.CLUSTER_POINTS,
    "dense_cluster_cost": dense_fit.DENSE_CLUSTER_COST,
    "read_lines": more.READ_LINES,
    "read_weight_table": more.READ_WEIGHT_TABLE,
    "read_dictionary": more.READ_DICTIONARY,
    "sort_by_key": more.SORT_BY_KEY,
    "rejected_term_weights": more.REJECTED_TERM_WEIGHTS,
    "rejected_points": more.REJECTED_POINTS,
    "topic_members": more.TOPIC_MEMBERS,
    "cluster_sizes": more.CLUSTER_SIZES,
    "build_doc_vectors": more.DOC_VECTORS,
    "vectorize_documents": more.DOC_VECTORS,
    "import_sparse_vectors": more.DOC_VECTORS,
    "seed_centroids": more.SEED_CENTROIDS,
    "centroid_shift": more.CENTROID_SHIFT,
    "write_pairs": more.WRITE_PAIRS,
    "assign_term_vectors": more.ASSIGN_TERM_VECTORS,
    "upsert_mistake_cells": more.UPSERT_MISTAKE_CELLS,
    "cluster_texts": cosine_fit.CLUSTER_TEXTS,
    "unknown_term_share": more.UNKNOWN_TERM_SHARE,
}


def reference_sql(name: str) -> str:
    """The reference SQL text of a job."""
    if name in REFERENCE_CONSTANTS:
        return REFERENCE_CONSTANTS[name]
    return resources.files(__package__).joinpath(REFERENCE_SQL[name]).read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in [*REFERENCE_SQL, *REFERENCE_CONSTANTS]}
