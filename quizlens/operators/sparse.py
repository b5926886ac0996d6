"""Sparse vectors: stored term weights, dictionary encoding, vector text forms.

Vectors have two forms. The long form (id, term_id, weight), one row per entry,
is what the computations use: it joins and aggregates without holding a whole
vocabulary in one row. The map form (id, vector map<bigint,double>) is the
public, one-row-per-document form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.functions.strings import DECIMAL, format_double, parse_decimal, parse_integer


# ---------------------------------------------------------------- stored weights


def weight_pairs(weights: DataFrame) -> DataFrame:
    """The stored weight table as raw text pairs (key=entry, value=weight)."""
    return weights.select(F.col("entry").alias("key"), F.col("weight").alias("value"))


def check_term_weights(weights: DataFrame, entry_col: str = "entry", weight_col: str = "weight") -> DataFrame:
    """Stored 'term@doc' rows split and typed, with a `reason` column (null when usable).

    The entry is split at its last '@': the term may itself hold '@' or '='.
    The doc id must be a decimal integer fitting 64 bits; the weight, with
    surrounding spaces removed, must be a finite decimal number.
    """
    entry = F.col(entry_col)
    parts = F.regexp_extract(entry, r"(?s)^(.*)@([^@]*)\z", 1), F.regexp_extract(entry, r"(?s)^(.*)@([^@]*)\z", 2)
    has_at = F.instr(entry, "@") > 0
    term = F.when(has_at, parts[0])
    doc_id = F.when(has_at, parse_integer(parts[1], "bigint"))
    weight = parse_decimal(F.trim(F.col(weight_col)))
    reason = (
        F.when(~has_at, F.lit("no_doc_id"))
        .when(term == "", F.lit("empty_term"))
        .when(doc_id.isNull(), F.lit("bad_doc_id"))
        .when(weight.isNull(), F.lit("bad_weight"))
    )
    return weights.select(
        entry.alias("entry"), F.col(weight_col).alias("raw_weight"),
        doc_id.alias("doc_id"), term.alias("term"), weight.alias("weight"), reason.alias("reason"),
    )


def parse_term_weights(weights: DataFrame) -> DataFrame:
    """(doc_id, term, weight) for every usable stored row; repeats stay repeated."""
    return check_term_weights(weights).where(F.col("reason").isNull()).select("doc_id", "term", "weight")


def rejected_term_weights(weights: DataFrame) -> DataFrame:
    """(entry, raw_weight, reason) of the stored rows that cannot be used."""
    return check_term_weights(weights).where(F.col("reason").isNotNull()).select("entry", "raw_weight", "reason")


def validate_dictionary(dictionary: DataFrame) -> int:
    """Fail if a term has two indexes; returns the dictionary size (the vector dimension)."""
    stats = dictionary.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("term").alias("terms")).first()
    if stats["n"] != stats["terms"]:
        example = (dictionary.groupBy("term").count().where("count > 1").select("term").first())
        raise ValueError(f"dictionary repeats term {example['term']!r}; each term needs one index")
    return int(stats["n"])


def encode_terms(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(doc_id, term_id, weight): each weighted term replaced by its index.

    Terms match only identical dictionary terms. Spark broadcasts the dictionary
    while its size allows.
    """
    return parsed.join(dictionary.select("term", "term_id"), "term").select("doc_id", "term_id", "weight")


def unknown_terms(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(term, rows, docs): weighted terms missing from the dictionary."""
    missing = parsed.join(dictionary.select("term"), "term", "left_anti")
    return missing.groupBy("term").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("docs")
    )


def unknown_term_share(parsed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(doc_id, rows, unknown_rows, row_share, mass, unknown_mass, mass_share) per document.

    How much of each document's weight rows, and of their absolute weight,
    falls on terms missing from the dictionary and so never reaches its
    vector. The dictionary side is one column of distinct terms; adaptive
    execution broadcasts it when small.
    """
    known = dictionary.select("term", F.lit(True).alias("_known"))
    flagged = parsed.join(known, "term", "left").select(
        "doc_id", F.col("_known").isNull().alias("_unknown"), F.abs("weight").alias("_mass"))
    per_doc = flagged.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("_unknown").cast("bigint")).alias("unknown_rows"),
        F.sum("_mass").alias("mass"),
        F.sum(F.when(F.col("_unknown"), F.col("_mass")).otherwise(F.lit(0.0))).alias("unknown_mass"),
    )
    return per_doc.select(
        "doc_id", "rows", "unknown_rows", (F.col("unknown_rows") / F.col("rows")).alias("row_share"),
        "mass", "unknown_mass", F.try_divide(F.col("unknown_mass"), F.col("mass")).alias("mass_share"),
    )


def distinct_doc_ids(parsed: DataFrame) -> DataFrame:
    """(doc_id): documents with at least one usable weight row."""
    return parsed.select("doc_id").distinct()


# ---------------------------------------------------------------- vectors


def sum_entries(entries: DataFrame, id_col: str = "doc_id", key_col: str = "term_id") -> DataFrame:
    """Long-form vectors with repeated (id, key) entries summed into one."""
    return entries.groupBy(id_col, key_col).agg(F.sum("weight").alias("weight"))


def to_map(long: DataFrame, id_col: str = "doc_id", key_col: str = "term_id") -> DataFrame:
    """(id, vector): long-form entries gathered into one map per id, keys ascending.

    Entries must already be unique per (id, key); an entry with a null key
    stands for an empty vector. One row holds one document,
    so its size is bounded by the document's distinct terms.
    """
    gathered = F.collect_list(F.struct(F.col(key_col).alias("k"), F.col("weight").alias("v")))
    entries = F.array_sort(F.filter(gathered, lambda e: e["k"].isNotNull()))
    return long.groupBy(id_col).agg(F.map_from_entries(entries).alias("vector"))


def to_long(vectors: DataFrame, id_col: str = "doc_id", key_col: str = "term_id") -> DataFrame:
    """(id, key, weight): map-form vectors as one row per entry."""
    return vectors.select(id_col, F.explode("vector").alias(key_col, "weight"))


def build_doc_vectors(encoded: DataFrame) -> DataFrame:
    """(doc_id, vector): each document's encoded weights as one sparse map.

    Repeated term ids are summed map-side per (document, term) first, so a
    document with very many rows is spread over many tasks; only the summed
    entries, at most one per dictionary term, are gathered per document.
    """
    return to_map(sum_entries(encoded))


def vector_norms(long: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, norm): Euclidean length of each long-form vector."""
    return long.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def _entries_text(vector: Column, render) -> Column:
    entries = F.array_sort(F.map_entries(vector))
    pieces = F.transform(entries, lambda e: F.concat(e["key"].cast("string"), F.lit(":"), render(e["value"]), F.lit("/")))
    return F.array_join(pieces, "")


def export_vectors(vectors: DataFrame, id_col: str = "doc_id", render=format_double) -> DataFrame:
    """(key, value): vectors as 'index:weight/' runs in ascending index order."""
    return vectors.select(F.col(id_col).cast("string").alias("key"), _entries_text(F.col("vector"), render).alias("value"))


_PIECE = rf"^[+-]?[0-9]+:{DECIMAL}\z"


def check_vector_text(pairs: DataFrame, id_col: str = "doc_id", id_type: str = "bigint") -> DataFrame:
    """Vector text rows with their pieces and a `reason` (null when readable)."""
    pieces = F.filter(F.split(F.col("value"), "/", -1), lambda p: p != "")
    # The parsed values are checked too: an index may not fit, a weight may overflow.
    bad_piece = F.exists(pieces, lambda p: ~p.rlike(_PIECE)
                         | F.split_part(p, F.lit(":"), F.lit(1)).try_cast("bigint").isNull()
                         | parse_decimal(F.split_part(p, F.lit(":"), F.lit(2))).isNull())
    key = parse_integer(F.col("key"), id_type)
    reason = (F.when(key.isNull(), F.lit("bad_key"))
              .when(F.col("value").isNull() | bad_piece, F.lit("bad_piece")))
    return pairs.select(key.alias(id_col), "key", "value", pieces.alias("_pieces"), reason.alias("reason"))


def import_sparse_vectors(pairs: DataFrame, id_col: str = "doc_id", id_type: str = "bigint") -> DataFrame:
    """(id, vector) from 'index:weight/' text; repeated indexes are summed.

    Each row is read by itself, without a shuffle, and gives one row; a text
    without entries gives the empty vector. Rows holding a piece that does not
    read as integer:number are left out (see rejected_vector_text). Centroid
    text reads the same way with id_col='cluster_id' and id_type='int'.
    """
    good = check_vector_text(pairs, id_col, id_type).where(F.col("reason").isNull())
    entries = F.array_sort(F.transform("_pieces", lambda p: F.struct(
        F.split_part(p, F.lit(":"), F.lit(1)).cast("bigint").alias("k"),
        parse_decimal(F.split_part(p, F.lit(":"), F.lit(2))).alias("v"))))
    # Equal indexes now stand side by side: each run of them, from its start to the next one's, is summed.
    starts = F.array_compact(F.transform("_e", lambda e, i: F.when(~F.get("_e", i - 1)["k"].eqNullSafe(e["k"]), i)))
    vector = F.map_from_entries(F.transform("_starts", lambda start, i: F.struct(
        F.get("_e", start)["k"],
        F.aggregate(F.slice("_e", start + 1, F.coalesce(F.get("_starts", i + 1), F.size("_e")) - start),
                    F.lit(0.0), lambda total, e: total + e["v"]))))
    return good.select(id_col, entries.alias("_e")).select("*", starts.alias("_starts")).select(id_col, vector.alias("vector"))


def rejected_vector_text(pairs: DataFrame) -> DataFrame:
    """(key, value, reason) of vector text rows that cannot be read."""
    return check_vector_text(pairs).where(F.col("reason").isNotNull()).select("key", "value", "reason")
