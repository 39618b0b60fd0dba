"""Embedding near-duplicates by tiled comparison along principal axes.

Vectors of one label are dealt into blocks of bounded size; each pair of
blocks is one tile. A tile turns its unit vectors onto their principal axes
and adds up products a few leading axes at a time. What the remaining axes can
add is bounded by the norms of the vectors' tails, so most pairs are settled
early, and a tile ends when no pair can still reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from claimsight.llm.components import connected_components
from claimsight.session import materialize, ship_library

BLOCK = 1024  # vectors of a block
AXES = 8  # axes added before each look at the bound
SLACK = 1e-9  # rounding of rotated products; pairs this close are decided on the given vectors


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``left`` and ``right`` whose cosine is at least ``threshold``."""
    lengths = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    a, b = left / lengths[0][:, None], right / lengths[1][:, None]
    _, axes = np.linalg.eigh(a.T @ a + b.T @ b)
    a, b = a @ axes[:, ::-1], b @ axes[:, ::-1]
    tails = (np.sqrt(np.cumsum((m * m)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b))
    tail_a, tail_b = (np.hstack([t, np.zeros((len(t), 1))]) for t in tails)
    first = min(AXES, a.shape[1])
    products = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(products + np.outer(tail_a[:, first], tail_b[:, first]) >= threshold - SLACK)
    sums = products[i, j]
    for start in range(first, a.shape[1], AXES):
        if not len(i):
            break
        end = min(start + AXES, a.shape[1])
        sums = sums + np.einsum("ij,ij->i", a[i, start:end], b[j, start:end])
        alive = sums + tail_a[i, end] * tail_b[j, end] >= threshold - SLACK
        i, j, sums = i[alive], j[alive], sums[alive]
    cosine = np.einsum("ij,ij->i", left[i], right[j]) / (lengths[0][i] * lengths[1][j])
    return i[cosine >= threshold], j[cosine >= threshold]


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 and links a-b: the smallest node that each one reaches."""
    roots = np.arange(count)
    while True:
        before = roots.copy()
        np.minimum.at(roots, before[a], before[b])
        np.minimum.at(roots, before[b], before[a])
        roots = roots[roots]
        if np.array_equal(roots, before):
            return roots


def compare_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per linked vector of a tile: how many rows it is linked to there, and the root of its links."""
    tile = tile.sort_values("node", ignore_index=True)
    own = np.flatnonzero(tile["block"] == tile["low"])
    same = tile["low"].iloc[0] == tile["high"].iloc[0]
    other = own if same else np.flatnonzero(tile["block"] != tile["low"])
    links = np.zeros(len(tile), np.int64)
    copies = tile["copies"].to_numpy()
    near = [np.zeros((2, 0), np.int64)]
    if len(own) and len(other):
        vectors = np.stack(tile["vector"])
        for start in range(0, len(own), 256):
            i, j = similar_pairs(vectors[own[start:start + 256]], vectors[other], threshold)
            a, b = own[start + i], other[j]
            a, b = a[a != b], b[a != b]
            np.add.at(links, a, copies[b])
            if not same:
                np.add.at(links, b, copies[a])
            roots = local_roots(a, b, len(tile))
            near.append(np.stack([np.flatnonzero(roots != np.arange(len(tile))), roots[roots != np.arange(len(tile))]]))
    roots = local_roots(*np.concatenate(near, axis=1), len(tile))
    nodes = tile["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "links": links, "near": nodes[roots]})[links > 0]


def embedding_groups(vectors: DataFrame, threshold: float = 0.93, block: int = BLOCK) -> DataFrame:
    """Every row of ``vectors(vec_id, embedding, label, ...)`` with its links and group.

    Two rows are linked when their labels are equal and not null and the
    cosine of their vectors, in double precision, is at least ``threshold``.
    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable) and kept (vec_id = component_id). Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and neither do vectors of different lengths. Equal vectors are
    compared once and counted as often as they occur.
    """
    rows = vectors.select("vec_id", F.col("label").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # adding zero turns a negative zero into the equal positive one
    rows = materialize(rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0)))))
    classes = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes.select("*", F.monotonically_increasing_id().alias("node"), F.size("vector").alias("length")))
    blocks = classes.groupBy("label", "length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = classes.join(blocks, ["label", "length"]).withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    tiles = dealt.select("label", "length", "node", "copies", "vector", "block",
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = tiles.select("node", "copies", "vector", "block", "label", "length", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    ship_library(vectors.sparkSession)
    links = materialize(tiles.groupBy("label", "length", "low", "high").applyInPandas(
        lambda tile: compare_tile(tile, threshold), "node long, links long, near long"))
    found = connected_components(links.select(F.col("node").alias("src"), F.col("near").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(counts, "node", "left").join(found, "node", "left").select(
        "label", "vector", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "node").alias("component"))
    heads = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(heads, "component").select("label", "vector", "component_id",
                                                      (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
