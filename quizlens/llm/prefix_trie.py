"""A trie of conversations: what every shared beginning holds and saves.

A node stands for the first turns that some conversations have in common. Each
turn is reduced to a digest, and the digests of eight turns in a row stand in
eight columns. One ROLLUP over these columns adds up all beginnings at once. What
goes beyond eight turns stands in further rows of eight columns, keyed by the node
that the eight turns before lead to.

A node belongs to the smallest conversation in it. That one is also the smallest in
all nodes further on along its path, so each conversation owns the end of its own
path. With that, sums over whole subtrees, in which every node counts once, become
plain sums over conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import stored

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
# Ids that are joined to one text at a time.
IDS_TOGETHER = 16_384


def _digest(value: Column) -> Column:
    """The first 16 bytes of a SHA-256."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation in order, as (id, n_bytes) of a digest and the text's UTF-8 size.

    `conversations` has conv_id, turn, role and text. Null turns come first;
    turns with one number are ordered by digest. A null role or text is empty.
    Texts are reduced before they are moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(_digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.octet_length(text).cast("long").alias("n_bytes"))
    placed = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", said.alias("said"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(placed)).alias("placed"))
    return grouped.select("conv_id", F.transform("placed", lambda p: p["said"]).alias("turns"))


def _next_node(node: Column, turn: Column) -> Column:
    return _digest(F.concat(node, turn["id"]))


def _rows_of_turns(lists: DataFrame) -> DataFrame:
    """One row for each eight turns: conv_id, n_turns, done (turns before), start (the node they lead to), t1 to t8, and
    left, the bytes of these turns and all later ones."""
    # The node before each row of turns, from the root on.
    starts = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.size("turns") / WIDTH)).cast("int")), F.array(F.lit(b"")),
        lambda nodes, i: F.when(i == 1, nodes).otherwise(F.concat(nodes, F.array(F.aggregate(
            F.slice("turns", (i - 2) * WIDTH + 1, F.lit(WIDTH)), F.element_at(nodes, -1), _next_node)))))
    rows = lists.select("conv_id", "turns", F.posexplode(starts).alias("row", "start")).withColumn("done", F.col("row") * WIDTH)
    left = F.aggregate(F.slice("turns", F.col("done") + 1, F.greatest(F.size("turns"), F.lit(1))), F.lit(0).cast("long"),
                       lambda total, t: total + t["n_bytes"])
    return rows.select("conv_id", F.size("turns").alias("n_turns"), "done", "start", left.alias("left"),
                       *[F.get("turns", F.col("done") + i).alias(t) for i, t in enumerate(TURNS)])


def _rolled_up(rows: DataFrame, sums: dict[str, str]) -> DataFrame:
    """The sums for every node: done, start, t1 to t8 up to the node, and i, how many of them it has."""
    return rows.sparkSession.sql(
        f"""SELECT * FROM (
              SELECT done, start, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS i,
                     {", ".join(f"{sql} AS {name}" for name, sql in sums.items())}
              FROM {{rows}} GROUP BY done, start, ROLLUP ({", ".join(TURNS)}))
            WHERE CASE WHEN i = 0 THEN done = 0 ELSE get(array({", ".join(TURNS)}), i - 1) IS NOT NULL END""",
        rows=rows).withColumn("depth", F.col("done") + F.col("i"))


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 over each node's ids, of which only a part is in memory at a time."""
    node = digest = None
    for rows in batches:
        found = []
        for at, ids in zip(rows["node"], rows["ids"]):
            if at == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                found.append((node, digest.hexdigest()))
            node, digest = at, hashlib.sha256(ids.encode())
        yield pd.DataFrame(found, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """(node, ends_sha256): for each node where conversations end, a digest of their ids."""
    last = rows.where(F.col("n_turns") <= F.col("done") + WIDTH)
    node = F.aggregate(F.filter(F.array(*TURNS), lambda t: t.isNotNull()), F.col("start"), _next_node)
    parts = last.groupBy(node.alias("node"), F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInPandas(
        _joined_ids, "node binary, ends_sha256 string")


def prefix_trie(lists: DataFrame) -> DataFrame:
    """The nodes of the trie of all conversations; lists: (conv_id, turns) rows, as turn_lists gives them.

    conv_id, an integer, is the smallest conversation in the node, and with depth
    tells nodes apart; parent_conv_id is that of the node above, null for the root.
    n_convs, n_children and n_leaves count the conversations in the node, the
    nodes right below it, and those below it (or itself) without children.
    saved_bytes are the bytes of text that needn't be stored again, or read again
    by a model, where conversations share turns in this node or below it.
    ends_sha256 is the SHA-256 of the ids of the conversations that end there,
    ascending and comma-joined.

    conv_id must be unique and not null. A conversation without turns ends in the
    root. Without any conversations there are no nodes.
    """
    rows = stored(_rows_of_turns(lists), "conversation-turns")
    owned = _rolled_up(rows, {"conv_id": "min(conv_id)", "deepest": "max(n_turns)"})
    last_bytes = F.coalesce(F.get(F.array(*TURNS), F.col("i") - 1)["n_bytes"], F.lit(0))
    owners = owned.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"), F.sum(last_bytes).alias("owned_bytes"),
        F.max_by(F.col("deepest") == F.col("depth"), "depth").alias("is_leaf"))
    # Bytes from a node's own turn on that belong to smaller conversations, and new nodes right below it.
    before = lambda i: " - ".join(["left", *[f"coalesce({t}.n_bytes, 0)" for t in TURNS[:max(0, i - 1)]]])
    saved = [f"sum(greatest(0, {before(i)} - coalesce(owned_bytes, 0)))" for i in range(WIDTH + 1)]
    children = [f"count_if(owns_from <= done + {i + 1} AND n_turns > done + {i})" for i in range(WIDTH + 1)]
    nodes = _rolled_up(rows.join(owners, "conv_id", "left"), {
        "conv_id": "min(conv_id)", "owns_from": "min(struct(conv_id, owns_from)).owns_from", "n_convs": "count(*)",
        "n_leaves": "count_if(is_leaf)", "saved": f"array({', '.join(saved)})", "children": f"array({', '.join(children)})"})
    path = lambda n: F.aggregate(F.slice(F.array(*TURNS), F.lit(1), n), F.col("start"), _next_node)
    nodes = nodes.select(
        path(F.col("i")).alias("node"), path(F.greatest(F.col("i") - 1, F.lit(0))).alias("parent"), "conv_id", "depth", "owns_from",
        "n_convs", F.get("children", "i").alias("n_children"), "n_leaves", F.get("saved", "i").alias("saved_bytes"))
    nodes = stored(nodes.join(_ends(rows), "node", "left"), "conversation-nodes")
    # Only where a conversation's own part begins, the node above belongs to another one.
    begins = (F.col("owns_from") == F.col("depth")) & (F.col("depth") > 0)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    own = nodes.where(~begins).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return nodes.where(begins).join(above, "parent").unionByName(own).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
