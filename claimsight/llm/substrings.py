"""Removal of passages that occur earlier in the corpus, found by doubling repeated windows.

Half-length windows come first. Of all the half-length windows inside one
full window the one with the smallest hash stands for it, so equal full
windows always choose the same one and only about a sixth of them is counted.
Windows around a half that occurs once cannot repeat and are dropped; the
others are extended to twice the length and grouped again, by two hashes that
have 96 bits together, so that chance never makes windows equal. Longer repeats
cover no further words, so the doubling ends there, or earlier when no
candidate survives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from claimsight.llm.words import (MULTIPLIER, document_key, list_values, map_batches, texts,
                                  window_hashes, word_hashes)


STEP = 6364136223846793005  # odd, so that it has an inverse modulo 2^64


def check_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A second hash, of 32 bits, of every run of ``length`` consecutive word hashes, from running sums."""
    if len(hashes) < length:
        return np.zeros(0, np.int32)
    terms = hashes * np.cumprod(np.full(len(hashes), STEP, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    back = np.cumprod(np.full(len(hashes) - length + 1, pow(STEP, -1, 1 << 64), np.uint64))
    return ((sums[length:] - sums[:-length]) * back >> np.uint64(32)).astype(np.uint32).view(np.int32)


def anchored_windows(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window of ``length`` word hashes: its hash, the hash of its anchor and where the anchor starts.

    The anchor is the window's half-length part with the smallest hash, the first of several.
    """
    if len(hashes) < length:
        return (np.zeros(0, np.int64),) * 3
    half = (length + 1) // 2
    rest = length - half
    halves = window_hashes(hashes, half)
    whole = halves[:len(halves) - rest] * MULTIPLIER + halves[rest:]
    places = np.arange(len(whole)) + sliding_window_view(halves, rest + 1).argmin(axis=1)
    return whole.view(np.int64), halves[places].view(np.int64), places


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Earlier means a smaller doc_id, or the same document and a smaller start.
    Returns one row per row of ``docs(doc_id, text, ...)``: doc_id, n_words,
    n_removed, kept_text (the kept words joined by one space). Null texts have
    no words. Documents without doc_id come after all others. Rows that repeat
    a doc_id stand at the same place in that order: a passage that first occurs
    there stays in each of them, whether their texts are equal or not.
    """
    rows = docs.select(F.col("doc_id").cast("long"), document_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    anchors = _repeated_anchors(rows, length)
    firsts = _first_windows(rows.join(anchors, "key", "left"), length)
    known = anchors.join(firsts, "key", "left")
    return _cut(rows.join(known, "key", "left"), length)


def _repeated_anchors(rows: DataFrame, length: int) -> DataFrame:
    """Per document, its anchors that occur more than once in the corpus."""
    def find(batches):
        for batch in batches:
            found, again = [], []
            for text in texts(batch):
                _, anchors, places = anchored_windows(_hashed(text.split()), length)
                values, counts = np.unique(anchors[np.diff(places, prepend=-1) != 0], return_counts=True)
                found.append(values)
                again.append(counts > 1)
            yield pa.RecordBatch.from_arrays(
                [_repeat(batch.column("key"), found), _joined(found, pa.int64()), _joined(again, pa.bool_())],
                ["key", "anchor", "again"])

    anchors = map_batches(rows.select("key", "text"), find, "key long, anchor long, again boolean")
    repeated = (anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
                .where("n > 1 OR again").select("anchor"))
    return anchors.join(repeated, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def _first_windows(rows: DataFrame, length: int) -> DataFrame:
    """Per document, the hashes of its candidate windows that occur in no earlier document."""
    def find(batches):
        for batch in batches:
            windows, checks = [], []
            for text, known in zip(texts(batch), list_values(batch.column("anchors"))):
                found = np.zeros(0, np.int64), np.zeros(0, np.int32)
                if len(known):
                    hashes = _hashed(text.split())
                    whole, anchors, _ = anchored_windows(hashes, length)
                    kept = np.flatnonzero(np.isin(anchors, known))
                    values, first = np.unique(whole[kept], return_index=True)
                    found = values, check_hashes(hashes, length)[kept[first]]
                windows.append(found[0])
                checks.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [_repeat(batch.column("key"), windows), _joined(windows, pa.int64()), _joined(checks, pa.int32())],
                ["key", "window", "check"])

    # the same columns as in the last step, so that both share one shuffle of the texts
    windows = map_batches(rows.select("doc_id", "key", "text", "anchors"), find, "key long, window long, check int")
    earliest = windows.groupBy("window", "check").agg(F.min("key").alias("key"))
    return earliest.groupBy("key").agg(F.collect_list("window").alias("firsts"))


def _hashed(words: list[bytes]) -> np.ndarray:
    return word_hashes(words, len(words))


def _repeat(keys: pa.Array, parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.repeat(keys.to_numpy(zero_copy_only=False), [len(p) for p in parts]), pa.int64())


def _joined(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(np.concatenate(parts) if parts else [], kind)


def cut_words(words: list[bytes], length: int, anchors: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """The words left after removing candidate windows that are not the first of their kind."""
    whole, own, _ = anchored_windows(_hashed(words), length)
    starts = np.flatnonzero(np.isin(own, anchors))
    values, first = np.unique(whole[starts], return_index=True)
    starts = np.delete(starts, first[np.isin(values, firsts)])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    return [w for w, k in zip(words, kept) if k]


def _cut(rows: DataFrame, length: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            counts, left = [], []
            for text, anchors, firsts in zip(texts(batch), list_values(batch.column("anchors")),
                                             list_values(batch.column("firsts"))):
                words = text.split()
                counts.append(len(words))
                left.append(cut_words(words, length, anchors, firsts) if len(anchors) else words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array([n - len(k) for n, k in zip(counts, left)], pa.int64()),
                 pa.array([b" ".join(k) for k in left], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return map_batches(rows.select("doc_id", "key", "text", "anchors", "firsts"), cut,
                       "doc_id long, n_words long, n_removed long, kept_text string")
