"""A Merkle manifest: proof that a dataset's rows are what they were.

Every row has a digest.  Digests of neighbours are hashed in pairs, level by level, up to one root
for each tree; the roots of all trees form a last tree with the root of the dataset.  Who knows
that root can check a row with the few digests beside its way up.

A tree is stored in van Emde Boas layout: cut at half its height into a top and many aligned
subtrees below, each stored in one piece and cut again in the same way.  The first cut is made by
Spark: each subtree below is one row of a table, built by one task, and the subtree above is built
from their roots.  Either holds about the square root of all nodes.  The further cuts order the
nodes within a row, so that the nodes on a way up lie close together at any size of a memory block.
:func:`place` computes where a node lies; nothing else describes the layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .scratch import Scratch

DIGEST = 32
_STEP = DIGEST + 1
# Ways up that are held at a time.
PIECE = 4096
# How a node on a way up is joined with its sibling.
LEFT, RIGHT, ALONE = b"LR-"


def field_digest(*columns: Column | str) -> Column:
    """SHA-256 of the fields, each written with its length in bytes, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def place(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` at ``depth`` lie in a van Emde Boas layout of so many levels."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        at += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


def _joined(*digests: bytes) -> bytes:
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def subtree(leaves: list[bytes], height: int) -> np.ndarray:
    """All nodes above ``leaves`` by place.  The last node of a level may have no sibling."""
    nodes = np.zeros(((2 << height) - 1, DIGEST), np.uint8)
    for depth in range(height, -1, -1):
        nodes[place(height + 1, depth, np.arange(len(leaves)))] = np.frombuffer(
            b"".join(leaves), np.uint8).reshape(-1, DIGEST)
        leaves = [_joined(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return nodes


def ways_up(nodes: np.ndarray, height: int, leaves: int, slots: np.ndarray) -> list[bytes]:
    """For each leaf the siblings on its way to the root of the subtree, each after its side."""
    steps = np.zeros((len(slots), height, _STEP), np.uint8)
    for up in range(height):
        index = slots >> up
        beside = index ^ 1
        there = beside < -(-leaves >> up)
        steps[:, up, 0] = np.where(there, np.where(index & 1, LEFT, RIGHT), ALONE)
        steps[there, up, 1:] = nodes[place(height + 1, height - up, beside[there])]
    return [way.tobytes() for way in steps]


def siblings(way: bytes) -> str:
    """The siblings on a way up, in hexadecimal digits."""
    return "".join(way[at + 1:at + _STEP].hex() for at in range(0, len(way), _STEP) if way[at] != ALONE)


def climb(leaf: bytes, way: bytes) -> bytes:
    """The root that follows from a leaf and the siblings on its way up."""
    for at in range(0, len(way), _STEP):
        side, beside = way[at], way[at + 1:at + _STEP]
        leaf = _joined(*((beside, leaf) if side == LEFT else (leaf, beside) if side == RIGHT else (leaf,)))
    return leaf


def ranked(leaves: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """Leaves with their ``rank`` in their ``tree``, the ``subtree`` that holds them below the first
    cut, its ``height``, their ``slot`` in it, and the height of the tree ``above`` the cut.

    Ranges of the order are sorted apart, so a tree of any size is spread over many tasks; only
    the number of leaves in each range is added up in sequence.
    """
    keys = ["tree", *order]
    ranges = scratch.keep("sorted", leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")))
    counts = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = scratch.keep("starts", counts.select("tree", "range", (before - F.col("first")).alias("shift"),
                                                  F.sum("size").over(tree).alias("leaves")))
    height = "IF(leaves = 1, 0, length(bin(leaves - 1)))"
    return ranges.join(starts, ["tree", "range"]).withColumns({
        "rank": F.col("at") + F.col("shift"), "height": F.expr(f"CAST(({height} + 1) DIV 2 AS int)")}).withColumns({
        "above": F.expr(f"CAST({height} - height AS int)"), "subtree": F.expr("shiftright(rank, height)"),
        "slot": F.expr("rank & (shiftleft(1L, height) - 1)")}).drop("range", "at", "shift", "leaves")


_SUBTREE = "tree string, subtree bigint, above int, height int, leaves bigint, root binary, nodes binary"


def _build(leaves: pd.DataFrame) -> pd.DataFrame:
    """The subtree over the leaves of one group."""
    first = leaves.iloc[0]
    nodes = subtree([bytes(d) for d in leaves.sort_values("slot")["digest"]], int(first["height"]))
    return pd.DataFrame({"tree": [first["tree"]], "subtree": [first["subtree"]], "above": [first["above"]],
                         "height": [first["height"]], "leaves": [len(leaves)],
                         "root": [nodes[0].tobytes()], "nodes": [nodes.tobytes()]})


def store_trees(leaves: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ranked leaves: the subtrees below the first cut, and those above."""
    below = scratch.keep("below", leaves.select("tree", "subtree", "above", "height", "slot", "digest").groupBy(
        "tree", "subtree").applyInPandas(_build, _SUBTREE))
    roots = below.select("tree", F.lit(0).cast("bigint").alias("subtree"), F.lit(0).alias("above"),
                         F.col("above").alias("height"), F.col("subtree").alias("slot"),
                         F.col("root").alias("digest"))
    return below, scratch.keep("above", roots.groupBy("tree").applyInPandas(_build, _SUBTREE))


def _ways(subtrees: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The way up of every leaf of the given subtrees, whose roots have the way up ``way``."""
    for batch in subtrees:
        for row in batch.itertuples():
            nodes = np.frombuffer(row.nodes, np.uint8).reshape(-1, DIGEST)
            for low in range(0, row.leaves, PIECE):
                slots = np.arange(low, min(row.leaves, low + PIECE))
                yield pd.DataFrame({"tree": row.tree, "rank": (row.subtree << row.height) + slots, "way": [
                    own + row.way for own in ways_up(nodes, row.height, row.leaves, slots)]})


def leaf_ways(below: DataFrame, above: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Subtrees below the cut with the way up of their roots, and the way up of every leaf.

    ``roots`` has the way up of the root of each tree.
    """
    tops = above.join(roots, "tree").mapInPandas(_ways, "tree string, rank bigint, way binary")
    placed = below.join(tops.withColumnRenamed("rank", "subtree"), ["tree", "subtree"])
    return placed, placed.mapInPandas(_ways, "tree string, rank bigint, way binary")


def _prove(rows: pd.DataFrame, subtrees: pd.DataFrame) -> pd.DataFrame:
    """Proof and recomputed root for the rows of one subtree."""
    tree = subtrees.iloc[0]
    nodes = np.frombuffer(tree["nodes"], np.uint8).reshape(-1, DIGEST)
    slots, found, proofs, roots = rows["slot"].to_numpy(np.int64), rows["found"].tolist(), [], []
    for low in range(0, len(rows), PIECE):
        own = ways_up(nodes, int(tree["height"]), int(tree["leaves"]), slots[low:low + PIECE])
        for leaf, way in zip(found[low:low + PIECE], own, strict=True):
            proofs.append(hashlib.sha256(siblings(way + tree["way"]).encode()).hexdigest())
            roots.append(climb(bytes(leaf), way + tree["way"]).hex())
    return pd.DataFrame({"id": rows["id"], "tree": rows["tree"], "leaf": [bytes(d).hex() for d in rows["digest"]],
                         "proof_sha256": proofs, "folded_root": roots})


def audit(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check every row as it was found later.

    ``rows`` has ``id`` (bigint), ``tree`` (string: the tree that the row belongs to), ``leaf`` (its
    digest in hexadecimal digits) and ``found`` (the digest at the time of the check).  Leaves
    stand by id, NULL first, and those that repeat an id by digest; trees stand by name, NULL first.
    Returns ``id``, ``leaf``, ``subroot`` (root of its tree), ``root`` (of the dataset),
    ``proof_sha256`` (digest of the siblings on its way up), ``folded_root`` (the root that follows
    from ``found``) and ``verified``.  No rows give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    scratch, last = Scratch(spark, "manifest"), Scratch(spark, "manifest_roots")
    # A mark before the name keeps a missing name apart from an empty one, and first.
    stored = scratch.keep("leaves", rows.select(
        F.col("id").cast("bigint").alias("id"), F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-")).alias("tree"),
        F.unhex("leaf").alias("digest"), F.unhex("found").alias("found")))
    leaves = scratch.keep("ranked", ranked(stored, ["id", "digest"], scratch))
    below, above = store_trees(leaves, scratch)
    subroots = last.keep("ranked", ranked(above.select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"], last))
    last_below, last_above = store_trees(subroots, last)
    top = last_above.first()

    roots = last_above.select("tree", F.lit(b"").alias("way"))
    named = leaf_ways(last_below, last_above, roots)[1].drop("tree").join(subroots.drop("tree"), "rank").select(
        F.col("name").alias("tree"), "way", F.lower(F.hex("digest")).alias("subroot"))
    named = last.keep("ways", named)
    placed = leaf_ways(below, above.drop("subroot"), named.drop("subroot"))[0]
    proven = leaves.groupBy("tree", "subtree").cogroup(placed.groupBy("tree", "subtree")).applyInPandas(
        _prove, "id bigint, tree string, leaf string, proof_sha256 string, folded_root string")
    root = F.lit(bytes(top["root"]).hex() if top else None)
    return proven.join(named.drop("way"), "tree").select(
        "id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
