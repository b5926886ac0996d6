"""Text operators: tokens, word counts, TF-IDF weights and the term dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quizlens.config import run_folder
from quizlens.functions.strings import tokens as token_array
from quizlens.operators.numbering import number_rows
from quizlens.sources.text import save_table


def tokenize(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("line_id", "doc_id")) -> DataFrame:
    """One row per token: the `keep` columns, position (0-based in its line) and word.

    Tokens are maximal runs of characters other than space, TAB, LF, CR and FF;
    case, punctuation and CJK text are kept.
    """
    return lines.select(*keep, F.posexplode(token_array(F.col(text_col))).alias("position", "word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """(word, n): occurrences of every token over all lines.

    Counts are combined map-side, so very frequent words cost one partial row
    per task before the shuffle.
    """
    words = lines.select(F.explode(token_array(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def approx_vocabulary_size(lines: DataFrame, text_col: str = "value", rsd: float = 0.005) -> DataFrame:
    """(distinct_words): HyperLogLog++ estimate of the number of distinct tokens.

    With rsd=0.005 an estimate off by 2% is a four-sigma event. Each task keeps
    one fixed-size sketch, whatever the vocabulary.
    """
    words = lines.select(F.explode(token_array(F.col(text_col))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def whole_term_counts(docs: DataFrame, tokens_col: str, doc_col: str) -> DataFrame:
    """(doc_id, term, count, doc_tokens) of arrays of tokens that each hold a whole document.

    Each array is sorted and counted by itself, so a task needs no memory for the
    terms of all its documents.
    """
    # As exploded arrays, both are made once a document and not again for each of its terms.
    once = lambda array: F.explode(F.array(array))
    ordered = docs.select(doc_col, once(F.sort_array(F.filter(tokens_col, lambda t: t.isNotNull()))).alias("_terms"))
    begins = F.transform("_terms", lambda t, i: F.when((i == 0) | (t != F.get("_terms", i - 1)), i))
    runs = ordered.select(doc_col, "_terms", once(F.filter(begins, lambda i: i.isNotNull())).alias("_begins"))
    tokens = F.size("_terms")
    each = runs.select(doc_col, "_terms", "_begins", F.posexplode("_begins").alias("_run", "_begin"))
    count = F.coalesce(F.get("_begins", F.col("_run") + 1), tokens) - F.col("_begin")
    return each.select(doc_col, F.get("_terms", F.col("_begin")).alias("term"), count.cast("long").alias("count"),
                       tokens.cast("long").alias("doc_tokens"))


def term_counts(lines: DataFrame, text_col: str = "value", doc_col: str = "doc_id") -> DataFrame:
    """(doc_id, term, count, doc_tokens): occurrences of each term per document.

    Counts are combined map-side per (document, term), so even a document
    holding a large share of the text is spread over many tasks. Document
    lengths come from those counts; joining them back is left to adaptive
    execution, which broadcasts them when small and splits a dominant document.
    text_col may also be an array of tokens made beforehand, for languages that
    don't part words by spaces. Null tokens don't count.
    """
    ready = isinstance(lines.schema[text_col].dataType, ArrayType)
    words = lines.select(doc_col, F.explode(text_col if ready else token_array(F.col(text_col))).alias("term"))
    words = words.where("term is not null") if ready else words
    counted = words.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("count"))
    lengths = counted.groupBy(doc_col).agg(F.sum("count").alias("doc_tokens"))
    return counted.join(lengths, doc_col)


def tf_idf_from_counts(counts: DataFrame, n_docs: int, doc_col: str = "doc_id") -> DataFrame:
    """(doc_id, term, weight) with weight = count / doc_tokens * ln(n_docs / df).

    df is the number of documents holding the term. The df table has one row per
    term; adaptive execution broadcasts it when its measured size is small and
    splits the partitions of very common terms otherwise.
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    joined = counts.join(df, "term")
    weight = (F.col("count") / F.col("doc_tokens")) * F.log(F.lit(float(n_docs)) / F.col("df"))
    return joined.select(doc_col, "term", weight.alias("weight"))


def tf_idf(lines: DataFrame, text_col: str = "value", doc_col: str = "doc_id", whole: bool = False) -> DataFrame:
    """TF-IDF weights of every (document, term) pair of the text, or of arrays of tokens.

    `whole` says that the rows are arrays of tokens and each is a document of its
    own, which takes less memory. The term counts are stored in the shared checkpoint folder, so the text is
    tokenized once and the document count reads one column of them.
    """
    counts = save_table((whole_term_counts if whole else term_counts)(lines, text_col, doc_col), run_folder(lines.sparkSession, "term-counts"))
    n_docs = counts.select(doc_col).distinct().count()
    return tf_idf_from_counts(counts, n_docs, doc_col)


def build_dictionary(terms: DataFrame, term_col: str = "term", partitions: int | None = None) -> DataFrame:
    """(term, term_id): distinct terms numbered from 0 in UTF-8 byte order, without gaps.

    No task ever sorts the whole vocabulary (see number_rows).
    """
    return number_rows(terms.select(F.col(term_col).alias("term")).distinct(), ["term"], "term_id", partitions)
