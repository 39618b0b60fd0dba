"""A Merkle manifest of a corpus: one root hash, and for every document the proof that it belongs to it.

Leaves form one tree per group, and the group roots form a tree of their own.
Proofs come from pointer jumping: every node first knows the step to its
parent. Joining the table with itself then doubles how far each node's steps
reach, until those of every leaf end at the root. A node whose height is no
multiple of the distance is never looked up again and is dropped, so all
rounds together carry little more than the leaves.

A step is the side of the sibling, L or R, and its digest; it is empty for a
node without sibling.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from claimsight.llm.words import map_batches
from claimsight.session import materialize

BLOCK_LEVELS = 12  # levels of a tree built by one task at a time: blocks of 4,096 nodes
BROADCAST_BYTES = 32 << 20


def leaf_hash(*fields: Column) -> Column:
    """The SHA-256 of fields, each as its length in bytes, a colon and its value; ``-`` for null."""
    def framed(field):
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(framed, fields)), 256)


def _sibling(step: Column) -> Column:
    return F.lower(F.hex(F.substring(step, 2, 32)))


def proof_hash(path: Column) -> Column:
    """The SHA-256 of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, _sibling), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the steps of its path lead to."""
    def parent(node, step):
        left = F.substring(step, 1, 1) == F.lit(b"L")
        return F.sha2(F.when(left, F.concat(_sibling(step), node)).otherwise(F.concat(node, _sibling(step))), 256)
    return F.aggregate(path, leaf, parent)


def merkle_proofs(docs: DataFrame, leaf: Column, group: Column, order: Column, keep: list[Column]) -> DataFrame:
    """Prove every row of ``docs`` to be part of the whole.

    Rows with equal ``group`` (null is a group of its own and the first) form
    a tree, ordered by ``order``, null first, then by ``leaf``. Equal rows are
    leaves of their own. Returns one row per row of ``docs``: row (a struct of the
    columns in ``keep``), leaf, subroot, root and path. An empty table gives none.
    """
    # a group's key sorts like the group and is never null
    key = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = _numbered(docs.select(key.alias("key"), order.alias("order"), leaf.alias("node"), F.struct(*keep).alias("row")))
    paths, subroots = _paths(leaves)
    tops = _numbered(subroots.select(F.lit("").alias("key"), F.col("key").alias("order"), "node", F.struct("key").alias("row")))
    top_paths, root = _paths(tops)
    tops = (tops.join(top_paths, ["key", "place"]).join(F.broadcast(root.select("key", F.col("node").alias("root"))), "key")
            .select("row.key", F.col("node").alias("subroot"), "root", F.col("path").alias("rest")))
    return (leaves.join(paths, ["key", "place"]).join(_small(materialize(tops)), "key")
            .select("row", F.col("node").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path")))


def _small(df: DataFrame, row_bytes: int = 2048) -> DataFrame:
    """Broadcast a stored table if its rows are few; otherwise joins shuffle it and adaptive execution splits hot keys."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree, from 0, and the tree's size.

    Rows are sorted over all tasks and counted per task, so no tree has to fit into one.
    """
    rows = materialize(leaves.repartitionByRange("key", "order", "node").sortWithinPartitions("key", "order", "node"))
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    counts = rows.groupBy("key", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    trees = Window.partitionBy("key")
    counts = counts.select("key", "part", "first", F.sum("n").over(trees).alias("size"),
                           (F.sum("n").over(trees.orderBy("part")) - F.col("n")).alias("before"))
    return materialize(rows.join(counts, ["key", "part"])
                       .select("key", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size", "node", "row"))


def block_steps(nodes: list[bytes], levels: int) -> tuple[list[list[bytes]], bytes]:
    """The steps to the parent of all nodes of a block, level by level, and the digest above the last level."""
    steps = []
    for _ in range(levels):
        steps.append([(b"L" + nodes[i - 1]) if i % 2 else (b"R" + nodes[i + 1]) if i + 1 < len(nodes) else b""
                      for i in range(len(nodes))])
        nodes = [sha256("".join(n.hex() for n in nodes[i:i + 2]).encode()).digest() for i in range(0, len(nodes), 2)]
    return steps, nodes[0]


def _steps(nodes: DataFrame, height: int) -> DataFrame:
    """Build up to BLOCK_LEVELS levels of all trees: the steps of their nodes, and what lies above as rows without step."""
    blocks = nodes.groupBy("key", "size", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node"))).alias("nodes"))

    def build(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                levels = min(BLOCK_LEVELS, (row["size"] - 1).bit_length())
                steps, top = block_steps([n["node"] for n in row["nodes"]], levels)
                left = -(-row["size"] >> levels)
                for up, level in enumerate(steps):
                    first = row["block"] << BLOCK_LEVELS - up
                    rows += [(row["key"], height + up, first + i, None, None, [s]) for i, s in enumerate(level)]
                rows.append((row["key"], height + levels, row["block"], left, top, None))
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["key", "height", "place", "size", "node", "path"])

    return map_batches(blocks.select("key", "size", "block", F.col("nodes")), build,
                       "key string, height int, place long, size long, node binary, path array<binary>")


def _paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, place, path) of all leaves up to the root of their tree, and (key, node) of the roots."""
    largest, total = leaves.agg(F.max("size"), F.count("*")).first()
    levels = max((largest or 1) - 1, 0).bit_length()
    nodes, parts, roots = leaves.select("key", "place", "size", F.unhex("node").alias("node")), [], []
    for height in range(0, max(levels, 1), BLOCK_LEVELS):
        built = materialize(_steps(nodes, height))
        above = built.where("path IS NULL").select("key", "place", "size", "node")
        parts.append(built.where("path IS NOT NULL").select("key", "height", "place", "path"))
        roots.append(above.where("size = 1"))
        nodes = above.where("size > 1")
    roots = reduce(DataFrame.unionByName, roots).select("key", F.lower(F.hex("node")).alias("node"))
    paths, trees, distance = reduce(DataFrame.unionByName, parts), roots.count(), 1
    while distance < levels:
        near = paths.where(F.col("height") % (2 * distance) == 0)
        far = paths.where(F.col("height") % (2 * distance) == distance).select(
            "key", (F.col("height") - distance).alias("height"), F.col("place").alias("above"), F.col("path").alias("further"))
        # at most this many nodes lie so high: each stands for 2^distance leaves, or is one of the last of its tree
        if ((total >> distance) * 2 + trees * levels) * 48 * distance <= BROADCAST_BYTES:
            far = F.broadcast(far)
        near = near.withColumn("above", F.shiftright("place", distance))
        paths = materialize(near.join(far, ["key", "height", "above"], "left").select(
            "key", "height", "place", F.concat("path", F.coalesce("further", F.array().cast("array<binary>"))).alias("path")))
        distance *= 2
    paths = paths.where("height = 0").select("key", "place", "path")
    alone = leaves.where("size = 1").select("key", "place", F.array().cast("array<binary>").alias("path"))
    return paths.unionByName(alone), roots
