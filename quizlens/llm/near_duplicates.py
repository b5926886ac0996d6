"""SimHash near-duplicate detection by multi-index hashing.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most one bit
of one of their halves. So each half is a key of a table, every fingerprint looks
up its own half and those one bit away, and the full distance of what it finds is
verified. No pair outside these small balls is looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import per_text, stored
from quizlens.llm.components import connected_components
from quizlens.llm.fingerprints import simhash

SHINGLE_WORDS = 3
MAX_BITS = 3
_HALF = 32


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_column(text: str = "text", shingle_words: int = SHINGLE_WORDS):
    """The SimHash of a text column, as the 64 bits of a signed long."""
    make = lambda: lambda t: (_signed(simhash(t, shingle_words)),)
    return per_text(make, "bits long")(text)["bits"]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) with a < b for all pairs of distinct `bits` that differ in 1 to max_bits bits (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3: halves one bit apart find no more")
    unique = fingerprints.select("bits").distinct()
    halves = [(0, F.col("bits").bitwiseAND((1 << _HALF) - 1)), (1, F.shiftrightunsigned("bits", _HALF))]
    table = unique.select("bits", F.explode(F.array(*[F.struct(F.lit(i).alias("half"), h.alias("key")) for i, h in halves]))
                          .alias("k")).select("bits", "k.*")
    # Of two halves one bit apart, the one without the bit asks for the one with it.
    ones = [F.lit(1 << b) for b in range(_HALF)]
    ball = F.concat(F.array(F.lit(0).cast("long")),
                    F.filter(F.array(*[o.cast("long") for o in ones]), lambda bit: F.col("key").bitwiseAND(bit) == 0))
    asked = table.select(F.col("bits").alias("asker"), "half", F.col("key"), F.explode(ball).alias("bit")).select(
        "asker", "half", F.col("key").bitwiseOR(F.col("bit")).alias("key"))
    apart = F.bit_count(F.col("asker").bitwiseXOR(F.col("bits")))
    # The planner doesn't count the exploded rows, and would broadcast them.
    return (
        asked.join(table.hint("merge"), ["half", "key"]).where((F.col("asker") != F.col("bits")) & (apart <= max_bits))
        .select(F.least("asker", "bits").alias("a"), F.greatest("asker", "bits").alias("b")).distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its columns but the text, `bits`, `root` and `component_id`.

    docs needs `doc_id` and `text`. Documents whose fingerprints differ in at most
    max_bits bits are linked, and component_id is the smallest doc_id reachable over
    links, the document's own included; root is the group's smallest fingerprint. Texts without words have fingerprint 0
    and are linked like others. Null ids never name a component unless all of its
    ids are null. Repeated rows return as often as they come.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in ("text", "bits", "root", "component_id")]
    rows = stored(docs.select(*kept, fingerprint_column("text", shingle_words).alias("bits")), "fingerprints")
    firsts = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-ids")
    roots = stored(connected_components(linked_fingerprints(firsts, max_bits)), "fingerprint-roots")
    root = F.coalesce("root", "bits")
    rooted = firsts.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first", root.alias("root"))
    # Only fingerprints with links need the smallest id of more than their own copies.
    smallest = rooted.join(roots.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("first").alias("least"))
    ids = rooted.join(smallest, "root", "left").select("bits", "root", F.coalesce("least", "first").alias("component_id"))
    return rows.join(stored(ids, "fingerprint-components"), "bits")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with one document of each near-duplicate group: the one with the smallest doc_id.

    The columns stay as they are. Of rows that share that id, one stays.
    """
    numbered = stored(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicate_groups(numbered.select("row", "doc.doc_id", "doc.text"), shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    chosen = groups.groupBy("root").agg(first).select("row")
    return numbered.join(chosen, "row", "left_semi").select("doc.*")
