"""K-d tree sharding: documents cut along their metadata into shards of equal bytes.

Equal texts form one point, so they always share a shard. A node that holds
several shards is split along its widest dimension, at the value that leaves
each side its part of the bytes. That value is found in two steps: bytes are
summed in a fixed number of bins per node, and only the points of the bin that
holds the value are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from claimsight.session import materialize

BINS = 4096
DIMENSIONS = ("length", "language", "origin")


def _points(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its bytes over all copies and its place between 0 and 1 in every dimension."""
    spread = F.xxhash64("text_crc32", "size").bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40)
    code = lambda c: F.pmod(F.xxhash64(c), F.lit(97)).cast("double")
    points = docs.groupBy("text_crc32", "size").agg(
        F.sum("size").alias("bytes"), F.min("lang").alias("lang"), F.min("source").alias("source"))
    # the hash keeps points apart that agree in a dimension, so that any share of them can be split off
    return points.select("text_crc32", "size", "bytes", ((F.log2(F.col("size") + 1.0) + spread / 16) / 48).alias("length"),
                         ((code(F.coalesce("lang", F.lit(""))) + spread) / 98).alias("language"),
                         ((code(F.coalesce("source", F.lit(""))) + spread) / 98).alias("origin"))


def _cuts(points: DataFrame) -> DataFrame:
    """(first, cut) per node: points below ``cut`` in the node's widest dimension go to its left side."""
    nodes = points.groupBy("first", "shards").agg(
        F.min("at").alias("low"), F.max("at").alias("high"), F.sum("bytes").alias("total"))
    wanted = F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")
    nodes = materialize(nodes.select("first", "low", "high", wanted.alias("wanted")))
    place = (F.col("at") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-12))
    binned = points.join(nodes, "first").withColumn("bin", F.floor(place * BINS))
    sums = binned.groupBy("first", "wanted", "bin").agg(F.sum("bytes").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("first").orderBy("bin")) - F.col("bytes")
    chosen = (sums.withColumn("before", before).where("before < wanted").groupBy("first")
              .agg(F.max("bin").alias("bin"), F.max("before").alias("before")))
    inside = binned.join(chosen, ["first", "bin"])
    upto = F.col("before") + F.sum("bytes").over(Window.partitionBy("first").orderBy("at", "text_crc32", "size"))
    # a point lies left of the cut when most of its own bytes do
    left = inside.withColumn("left", upto - F.col("bytes") / 2 < F.col("wanted"))
    cut = F.coalesce(F.min(F.when(~F.col("left"), F.col("at"))), F.max("at") + 1e-12)
    return left.groupBy("first").agg(cut.alias("cut"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of ``docs(doc_id, text, lang, source, ...)`` into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus one; null counts as
    none), text_crc32, shard and slot, a gapless number from 0 within the
    shard. Null metadata count as empty. A text whose copies outweigh a shard fills one alone.
    """
    docs = docs.select("doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    docs = materialize(docs.withColumn("position", F.monotonically_increasing_id()))
    points = _points(docs).withColumns({"first": F.lit(0), "shards": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = materialize(points)
        points = _split(points)
    rows = docs.join(points.select("text_crc32", "size", F.col("first").alias("shard")), ["text_crc32", "size"])
    return _numbered(rows.select("doc_id", "size", "text_crc32", "shard", "position"))


def _split(points: DataFrame) -> DataFrame:
    """One level of the tree: every node with more than one shard becomes two."""
    done, open_ = points.where("shards = 1"), points.where("shards > 1")
    widths = open_.groupBy("first").agg(*((F.max(d) - F.min(d)).alias(f"width_{d}") for d in DIMENSIONS))
    widest = F.greatest(*(f"width_{d}" for d in DIMENSIONS))
    at = F.coalesce(*(F.when(F.col(f"width_{d}") == widest, F.col(d)) for d in DIMENSIONS))
    open_ = open_.join(widths, "first").select(*points.columns, at.alias("at"))
    half = F.floor(F.col("shards") / 2).cast("int")
    right = F.col("at") >= F.col("cut")
    moved = open_.join(_cuts(open_), "first").select(
        *(c for c in points.columns if c not in ("first", "shards")),
        F.when(right, F.col("first") + half).otherwise(F.col("first")).alias("first"),
        F.when(right, F.col("shards") - half).otherwise(half).alias("shards"))
    return done.unionByName(moved)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard without gaps: per partition of the scan first, then shifted by the partitions before."""
    rows = rows.withColumn("part", F.shiftright("position", 33))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    counts = counts.select("shard", "part", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("position")) - 1
    return rows.withColumn("own", own).join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("own") + F.col("before")).alias("slot"))
