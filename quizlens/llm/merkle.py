"""A manifest of a table: one Merkle tree for each group of rows, and one over the groups.

Rows become leaves, ordered within their tree. Each two consecutive nodes make
the node above them, a last odd one alone, until one is left. The tops of the
trees, ordered by tree, make the last tree in the same way.

Trees are cut into aligned blocks of 4,096 nodes. A task builds one block at a
time, and the tops of the blocks are the nodes of the next table, so the tables
shrink 4,096-fold from one to the next and no task ever holds more than a block.

Nothing stored is ever changed. A leaf that differs from the stored one makes a
version of the tree: only the nodes above that leaf are made anew, and all others
are shared with the stored tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quizlens.llm.common import stored

# Levels that one task builds: a block has 2 ** 12 = 4,096 nodes.
BLOCK_LEVELS = 12

_NODES = "tree string, pos long, size long, node string"
_PATHS = "tree string, pos long, subroot string, path array<string>"
_PROOFS = {"id": "long", "node": "string", "subroot": "string", "path": "array<string>", "version_root": "string"}


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values as text: '-' for null, else the byte count, ':' and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(*nodes: str) -> str:
    """The node above one or two nodes, given as hex text."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def fold(node: str, path: list[str]) -> str:
    """The top of the version in which `node` stands at the foot of a path.

    Each step is '<' or '>' and the sibling that stands before or after; '>'
    alone where there is none.
    """
    for step in path:
        node = parent(step[1:], node) if step[0] == "<" else parent(node, step[1:])
    return node


def _levels(block: pd.DataFrame, height: int) -> list[list[str]]:
    """A block's nodes, level by level up to its top, which is `height` levels up or the tree's top."""
    levels, size = [block["node"].tolist()], block["size"].iloc[0]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([parent(*below[i:i + 2]) for i in range(0, len(below), 2)])
        size = (size + 1) // 2
    return levels


def _path(levels: list[list[str]], i: int) -> list[str]:
    """The steps from node i of a block to the block's top."""
    steps = []
    for level in levels[:-1]:
        steps.append("<" + level[i - 1] if i % 2 else ">" + "".join(level[i + 1:i + 2]))
        i //= 2
    return steps


def _block_top(block: pd.DataFrame, height: int) -> pd.DataFrame:
    block = block.sort_values("pos")
    above = block.iloc[:1].assign(node=_levels(block, height)[-1])
    return above.assign(pos=above["pos"] // 2 ** height, size=(above["size"] - 1) // 2 ** height + 1)


def _paths_in_block(block: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    """The nodes of one block with their paths to the root; above: the block's top with its own."""
    block = block.sort_values("pos")
    levels = _levels(block, height)
    on = list(above["path"].iloc[0])
    return block.assign(subroot=above["subroot"].iloc[0], path=[_path(levels, i) + on for i in range(len(block))])


def _inner_paths(block: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    return _paths_in_block(block, above, height)[["tree", "pos", "subroot", "path"]]


def _proofs(block: pd.DataFrame, above: pd.DataFrame, height: int) -> pd.DataFrame:
    leaves = _paths_in_block(block, above, height)
    now = leaves["now"].where(leaves["now"].notna(), leaves["node"])
    return leaves.assign(version_root=[fold(leaf, path) for leaf, path in zip(now, leaves["path"])])[list(_PROOFS)]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with pos, their place in their tree by the order columns, and size, the tree's number of rows.

    Rows are range-partitioned and sorted, so a tree may spread over all tasks;
    only one count for each task and tree is summed up.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Repeated rows part by their place in the input, so that they don't meet in one task.
    keys = ["tree", *order, "_tie"]
    placed = stored(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                    .drop("_tie").withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "merkle-leaves")
    runs = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("pos", height).alias("block"))


def _grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes, then the tops of their blocks, and so on until each tree has one node."""
    tables = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        blocks = _blocks(tables[-1].select("tree", "pos", "size", "node"), height)
        tables.append(stored(blocks.applyInPandas(lambda block: _block_top(block, height), _NODES), "merkle-nodes"))
        size = (size - 1) // 2 ** height + 1
    return tables


def _with_paths(nodes: DataFrame, above: DataFrame, height: int, function: Callable, returns: str) -> DataFrame:
    """Call function with each block of nodes, the path of its top and the height of a block."""
    return _blocks(nodes, height).cogroup(_blocks(above, 0)).applyInPandas(lambda block, top: function(block, top, height), returns)


def _descended(tables: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """Paths of the first table's nodes, given those of the last table's."""
    for nodes in reversed(tables[:-1]):
        tops = stored(_with_paths(nodes.select("tree", "pos", "size", "node"), tops, height, _inner_paths, _PATHS), "merkle-paths")
    return tops


def prove_rows(rows: DataFrame, leaf: str = "leaf", now: str = "now", tree: str = "lang", row_id: str = "doc_id",
               height: int = BLOCK_LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, proof, version_root, verified) for every row of a table of leaves.

    `leaf` is a row's digest (see digest_of) when the manifest is made, and `now`
    its digest when it is checked, null if unchanged. Rows with one value of
    `tree`, null included, make one tree, in ascending order of the integer
    `row_id` (nulls first, ties by leaf). proof holds the steps that fold() takes
    from the leaf to the root. version_root is the root of the version that has
    `now` in place of the leaf, and verified tells whether it is still the root.
    A task builds `height` levels of a tree at a time.

    Repeated rows are leaves of their own. An empty table gives no rows. Other
    columns are ignored, whatever their names.
    """
    # A null tree sorts first, before the empty name.
    name = F.coalesce(F.concat(F.lit("="), rows[f"`{tree}`"]), F.lit(""))
    leaves = _numbered(rows.select(name.alias("tree"), rows[f"`{row_id}`"].cast("long").alias("id"), rows[f"`{leaf}`"].alias("node"),
                                   rows[f"`{now}`"].alias("now")), ["id", "node"])
    trees = _grown(leaves, height)
    subroots = _numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    over_trees = _grown(subroots, height)
    top = over_trees[-1].select("tree", "pos", F.col("node").alias("subroot"), F.array().cast("array<string>").alias("path"))
    root = top.select("subroot").first()
    paths = _descended(over_trees, top, height).select("pos", "path")
    tops = subroots.join(paths, "pos").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"),
                                              F.col("node").alias("subroot"), "path")
    proofs = _with_paths(leaves, _descended(trees[1:], tops, height), height, _proofs,
                         ", ".join(f"{name} {kind}" for name, kind in _PROOFS.items()))
    root = F.lit(root[0] if root else None).cast("string")
    return proofs.select("id", F.col("node").alias("leaf"), "subroot", root.alias("root"), F.col("path").alias("proof"), "version_root",
                         (F.col("version_root") == root).alias("verified"))
