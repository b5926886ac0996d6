"""Term-keyed vectors: question vectors and centroids keyed by the term text itself.

Question vector lines read 'question_id TAB "term":w,"term":"w",...', sometimes
wrapped in braces; centroid vectors read 'term:w/term:w/'. Both become long
form rows keyed by the term, so cosine assignment needs no dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.functions.strings import DECIMAL, parse_decimal, parse_integer

# One '"term":w' entry: a quoted term without '"' inside, then a decimal weight
# written bare or in quotes.
ENTRY_PATTERN = '"([^"]*)":"?(' + DECIMAL + ')"?'


def check_term_vector_lines(lines: DataFrame) -> DataFrame:
    """Lines with their question id and a `reason` (null when the id is readable)."""
    has_tab = F.instr(F.col("line"), "\t") > 0
    id_text = F.substring_index(F.col("line"), "\t", 1)
    qid = F.when(has_tab, parse_integer(id_text, "int"))
    rest = F.when(has_tab, F.expr("substr(line, instr(line, '\t') + 1)"))
    reason = F.when(~has_tab, F.lit("no_tab")).when(qid.isNull(), F.lit("bad_id"))
    return lines.select("line_id", "line", qid.alias("id"), rest.alias("_rest"), reason.alias("reason"))


def import_term_vectors(lines: DataFrame) -> DataFrame:
    """(line_id, id, term, weight): one row per term of each accepted line.

    Weights of a term repeated within a line are summed. A line with a valid id
    and no terms gives no rows.
    """
    good = check_term_vector_lines(lines).where(F.col("reason").isNull())
    terms = F.regexp_extract_all(F.col("_rest"), F.lit(ENTRY_PATTERN), 1)
    weights = F.regexp_extract_all(F.col("_rest"), F.lit(ENTRY_PATTERN), 2)
    entries = good.select("line_id", "id", F.explode(F.arrays_zip(terms.alias("t"), weights.alias("w"))).alias("e"))
    typed = entries.select("line_id", "id", F.col("e.t").alias("term"), parse_decimal(F.col("e.w")).alias("weight"))
    return typed.where(F.col("weight").isNotNull()).groupBy("line_id", "id", "term").agg(
        F.sum("weight").alias("weight")
    )


def accepted_term_vector_lines(lines: DataFrame) -> DataFrame:
    """(line_id, id) of every line with a readable question id."""
    return check_term_vector_lines(lines).where(F.col("reason").isNull()).select("line_id", "id")


def rejected_term_vector_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, reason) of lines without a readable question id."""
    return check_term_vector_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def check_term_centroids(centroids: DataFrame) -> DataFrame:
    """Centroid pieces split at their last ':' with a `reason` (null when readable)."""
    pieces = F.filter(F.split(F.col("vector"), "/", -1), lambda p: p != "")
    exploded = centroids.select("cluster_id", F.explode(pieces).alias("piece"))
    has_colon = F.instr(F.col("piece"), ":") > 0
    term = F.regexp_extract(F.col("piece"), r"(?s)^(.*):([^:]*)\z", 1)
    weight = parse_decimal(F.regexp_extract(F.col("piece"), r"(?s)^(.*):([^:]*)\z", 2))
    reason = F.when(~has_colon, F.lit("no_colon")).when(weight.isNull(), F.lit("bad_weight"))
    return exploded.select("cluster_id", "piece", term.alias("term"), weight.alias("weight"), reason.alias("reason"))


def read_term_centroids(centroids: DataFrame) -> DataFrame:
    """(cluster_id, term, weight); weights of a term repeated in one centroid are summed."""
    good = check_term_centroids(centroids).where(F.col("reason").isNull())
    return good.groupBy("cluster_id", "term").agg(F.sum("weight").alias("weight"))


def rejected_term_centroid_pieces(centroids: DataFrame) -> DataFrame:
    """(cluster_id, piece, reason) of centroid pieces that cannot be read."""
    return check_term_centroids(centroids).where(F.col("reason").isNotNull()).select("cluster_id", "piece", "reason")
