"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimsight.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(src, dst)``.

    The component is the smallest node that links reach. Each step hangs a
    node's larger neighbours, then its smaller ones, on the smallest of them;
    the number of steps grows with the logarithm of the longest chain. All
    steps are joins and partial minima, so a node with very many links is
    split over tasks. Links from a node to itself are ignored; an empty table gives none.
    """
    edges = materialize(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .where("src > dst").distinct())
    seen = _signature(edges)
    while seen[0]:
        edges = materialize(_small_star(_large_star(edges)))
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src"))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(lowest, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(lowest.select("src", F.col("low").alias("dst"))).distinct()
