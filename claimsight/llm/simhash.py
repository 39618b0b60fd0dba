"""SimHash near-duplicate detection with a segment-popcount grid.

A fingerprint's 64 bits are cut into 16 segments of four and mapped to the
number of set bits in each. The Manhattan distance of these points never
exceeds the number of differing bits, so a range join on the grid of points
finds every candidate pair; the bits themselves then decide. Where many
fingerprints share a grid cell, the segments shrink to single bits, at which
the two distances agree and no pair needs to be formed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from claimsight.llm.components import connected_components
from claimsight.llm.words import map_batches, texts
from claimsight.session import materialize

SEGMENTS = 16
SEGMENT_BITS = 4
CROWDED = 8  # cells with more fingerprints are refined instead of paired


def fingerprint(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Replace the column ``text`` by its ``fingerprint`` (a signed long holding the 64 bits)."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def score(batches):
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in texts(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(found)],
                                             [*(f.name for f in others), "fingerprint"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "fingerprint long"])
    return map_batches(docs, score, schema)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(src, dst) links that connect the same fingerprints as all pairs within ``max_bits`` do.

    ``prints`` holds distinct values in ``fingerprint``. Crowded cells yield a
    link to one common member instead of every pair.
    """
    cells = prints.select("fingerprint", F.lit(0).alias("step"), _popcounts(F.col("fingerprint")).alias("cell"))
    cells = materialize(_around(cells, (max_bits + 1) // 2, _grid_steps).select("fingerprint", "cell"))
    shared = cells.groupBy("cell").count().where("count > 1")
    members = materialize(cells.join(shared, "cell"))
    sparse = members.where(F.col("count") <= CROWDED)
    pairs = (sparse.select("cell", F.col("fingerprint").alias("src"))
             .join(sparse.select("cell", F.col("fingerprint").alias("dst")), "cell")
             .where((F.col("src") < F.col("dst"))
                    & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
             .select("src", "dst"))
    crowded = members.where(F.col("count") > CROWDED).select("fingerprint").distinct()
    return pairs.union(_bit_level_links(crowded, max_bits))


def _popcounts(value: Column) -> Column:
    """Set bits of each four-bit segment, one hexadecimal digit per segment."""
    ones = F.lit(0x1111111111111111)
    return reduce(Column.__add__, (F.shiftrightunsigned(value, i).bitwiseAND(ones) for i in range(SEGMENT_BITS)))


def _grid_steps(cell: Column) -> list[Column]:
    steps = []
    for shift in range(0, SEGMENTS * SEGMENT_BITS, SEGMENT_BITS):
        digit, one = F.shiftrightunsigned(cell, shift).bitwiseAND(F.lit(15)), F.lit(1 << shift)
        steps += [F.when(digit < SEGMENT_BITS, cell + one), F.when(digit > 0, cell - one)]
    return steps


def _bit_steps(cell: Column) -> list[Column]:
    return [cell.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]


def _around(points: DataFrame, radius: int, steps) -> DataFrame:
    """Every point with all cells at most ``radius`` steps away and the least such number.

    Two points at distance d have a common cell at most half of d, rounded up, from each.
    """
    for i in range(radius):
        near = F.array(F.struct(F.col("step"), F.col("cell")),
                       *(F.struct(F.lit(i + 1).alias("step"), c.alias("cell")) for c in steps(F.col("cell"))))
        points = points.select("fingerprint", F.explode(near).alias("near")).select("fingerprint", "near.*")
        points = points.where("cell IS NOT NULL")
        if i:
            points = points.groupBy("fingerprint", "cell").agg(F.min("step").alias("step"))
    return points


def _bit_level_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """With one-bit segments, all fingerprints around a common cell are linked through its nearest ones."""
    points = prints.select("fingerprint", F.lit(0).alias("step"), F.col("fingerprint").alias("cell"))
    points = _around(points, (max_bits + 1) // 2, _bit_steps)
    inner = F.when(F.col("step") <= max_bits // 2, F.col("fingerprint"))
    centre = points.groupBy("cell").agg(F.min(inner).alias("dst"), F.count("*").alias("n")).where("n > 1")
    return (points.join(centre, "cell").where("dst IS NOT NULL AND dst <> fingerprint")
            .select(F.col("fingerprint").alias("src"), "dst"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` with its fingerprint and group.

    Returns doc_id, position (a number of the row within ``docs``), fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id of the group.
    Null and wordless texts have fingerprint zero and group together. A null
    doc_id never names a group that has another id. Other columns are ignored.
    """
    rows = materialize(fingerprints(docs.select("doc_id", F.monotonically_increasing_id().alias("position"), "text"),
                                    words))
    groups = group_fingerprints(rows, max_bits)
    return rows.join(groups, "fingerprint").select(
        "doc_id", "position", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "keeper")


def group_fingerprints(rows: DataFrame, max_bits: int) -> DataFrame:
    """Per distinct fingerprint: component_id and the position of the group's first row by doc_id."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "position"))
    classes = rows.groupBy("fingerprint").agg(first.alias("first"))
    found = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    classes = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    heads = classes.groupBy("component").agg(F.min("first").alias("head"))
    return classes.join(heads, "component").select(
        "fingerprint", F.col("head.doc_id").alias("component_id"), F.col("head.position").alias("keeper"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the row with the smallest doc_id of each near-duplicate group; all columns stay as they are.

    ``docs`` must return the same rows in the same order when read twice, as files do.
    """
    dropped = near_duplicate_groups(docs, words, max_bits).where("position <> keeper").select("position")
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("position"))
    return rows.join(dropped, "position", "left_anti").select("row.*")
