"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by size. Within a size class, an item's sketch is its
smallest shingle hashes, as many as make it impossible for a document that
holds the required share of the item to miss all of them. Documents that meet
a sketch are candidates and are then checked against all shingles of the item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from claimsight.llm.words import list_column, map_batches, window_hashes, word_hashes
from claimsight.session import materialize

FILTER_BITS = 1 << 26  # fixed size of the shingle filter that every task holds (8 MB)
WORD = re.compile(r"\w+")


def shingle_hashes(text: str | None, lengths: Iterable[int] = (5,)) -> np.ndarray:
    """Distinct, sorted hashes of the runs of so many words, ignoring case and punctuation."""
    found = WORD.findall((text or "").lower())
    hashes = word_hashes(found, len(found))
    return np.unique(np.concatenate([window_hashes(hashes, n) for n in lengths]))


def sketch_size(shingles: int, containment: float) -> int:
    """Sketch length of the size class of an item: one more than any item of the class may miss."""
    largest = (1 << int(shingles).bit_length()) - 1
    return min(shingles, int(largest * (1 - containment) + 1e-9) + 1)


def item_sketches(items: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """(item_id, item, length, shingles, sketch) of ``items(item_id, text, ...)``; ``item`` numbers the rows.

    A shingle has ``length`` words: ``words``, or all of a shorter item. Items without a word are left out.
    """
    def sketch(batches):
        for batch in batches:
            rows = batch.column("text").to_pylist()
            lengths = [max(1, min(words, len(WORD.findall(t or "")))) for t in rows]
            found = [shingle_hashes(t, [n]) for t, n in zip(rows, lengths)]
            small = [f[:sketch_size(len(f), containment)] if len(f) else f for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), batch.column("item"), pa.array(lengths, pa.int32()),
                 list_column([f.view(np.int64) for f in found], np.int64),
                 list_column([s.view(np.int64) for s in small], np.int64)], ["item_id", "item", "length", "shingles", "sketch"])

    rows = items.select(F.col("item_id").cast("long"), F.monotonically_increasing_id().alias("item"), "text")
    return map_batches(rows, sketch, "item_id long, item long, length int, shingles array<long>, sketch array<long>").where(
        F.size("shingles") > 0)


def shingle_filter(sketches: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all item shingles, built by the executors."""
    place = F.explode("shingles").alias("hash")
    place = sketches.select(place).select((F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    places = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for part, bits in parts.collect():
        places[part * 4096:part * 4096 + len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return places


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, position, item_id, containment) where a document holds that share of an item's shingles.

    ``position`` numbers the rows of ``docs(doc_id, text, ...)``. Items under ``words`` words are found where all
    their words follow each other. Null and empty texts match nothing.
    """
    sketches = materialize(item_sketches(items, words, containment))
    places = shingle_filter(sketches)
    lengths = [n for n, in sketches.select("length").distinct().collect()] or [words]  # at most ``words`` numbers

    def meet(batches):
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                hashes = shingle_hashes(text, lengths)
                place = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                # parts of 4096 bytes are numbered from 1
                known = places[place // 8 + 4096] >> (place % 8).astype(np.uint8) & 1
                found.append(hashes[known == 1].view(np.int64))
            some = np.flatnonzero([len(f) > 0 for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(some)), batch.column("position").take(pa.array(some)),
                 list_column([found[i] for i in some], np.int64)], ["doc_id", "position", "met"])

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("position"), "text")
    met = materialize(map_batches(rows, meet, "doc_id long, position long, met array<long>"))
    hashes = met.select("position", F.explode("met").alias("hash"))
    candidates = hashes.join(sketches.select("item", F.explode("sketch").alias("hash")), "hash").select(
        "position", "item").distinct()
    share = F.size(F.array_intersect("met", "shingles")) / F.size("shingles")
    return (candidates.join(met, "position").join(sketches.select("item", "item_id", "shingles"), "item")
            .select("doc_id", "position", "item_id", share.alias("containment"))
            .where(F.col("containment") >= containment))


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8) -> DataFrame:
    """Keep the rows of ``docs`` that hold no item; all columns stay as they are.

    ``docs`` must return the same rows in the same order when read twice, as files do.
    """
    dropped = contaminated(docs, items, words, containment).select("position").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("position"))
    return rows.join(dropped, "position", "left_anti").select("row.*")
