"""Ranked lexical search with bounds on pairs of terms.

Documents are indexed in segments. A segment lists, per term, the documents
that hold it with the term's part of their score (its impact). For terms that
questions use together it also stores the highest joint impact in any document
that holds both. While a question is answered, terms that seldom occur go
first. As soon as the rest can't lift a document to the k-th best score so far,
documents without a term seen yet are skipped, and the others are only
completed while they can still succeed. Joint impacts make that bound tighter
than the sum of each term's own maximum: two terms that never meet in one
document count only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from claimsight.llm.words import list_column, map_batches, texts
from claimsight.session import materialize

SEGMENT_DOCS, SEGMENT_TERMS = 1 << 16, 1 << 22  # bounds on a segment: documents, and occurrences of indexed terms
BLOCK_TERMS = 100_000  # terms of the items answered in one pass over the documents
# ASCII letters become lower-case, other ASCII signs but digits divide terms, all else belongs to them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank ``docs(doc_id, text, ...)`` for every item of ``items(item_id, text, ...)``.

    Returns (item_id, rank, doc_id, score) of the k documents with the highest
    score above 0; equal scores go by doc_id. Null and empty texts have no terms and
    match nothing; documents without doc_id are left out. Rows that repeat an item_id
    form one item. Items are answered in blocks, so their number isn't limited by memory.
    """
    found = None
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    for block in _blocks(items):
        segments = index_documents(docs, {t for _, terms in block for t in terms})
        known = statistics(segments)
        ordered = {item: sorted((t for t in terms if t in known[2]), key=lambda t: (-known[2][t], t)) for item, terms in block}
        some = _best(rate(segments, known, ordered), ordered, k)
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Items with their distinct terms, as many at a time as BLOCK_TERMS allows."""
    def distinct(batches):
        for batch in batches:
            found = [[t.decode() for t in set(terms_of(t))] for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.string()))],
                                             ["item_id", "terms"])

    rows = map_batches(items.select(F.col("item_id").cast("long"), "text"), distinct, "item_id long, terms array<string>")
    block, size = [], 0
    for item in rows.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).toLocalIterator():
        if block and size + len(item["terms"]) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((item["item_id"], [t.encode() for t in item["terms"]]))
        size += len(item["terms"])
    if block:
        yield block


SEGMENT = ("with_terms long, total long, docs array<long>, lengths array<long>, terms array<binary>, ends array<int>, "
           "places array<int>, counts array<int>")


def index_documents(docs: DataFrame, terms: set[bytes]) -> DataFrame:
    """Segments with the occurrences of ``terms``, written once.

    ``with_terms`` and ``total`` count the documents with any term and all terms with
    repeats. The others describe the documents that hold one of ``terms``: doc_id and
    length, and per term the end of its part of ``places`` (in ``docs``) and ``counts``.
    """
    names = sorted(terms)

    def build(batches):
        number = {t: i for i, t in enumerate(names)}
        with_terms = total = held = 0
        ids, lengths, found = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                words = terms_of(text)
                with_terms += bool(words)
                total += len(words)
                own = [i for i in map(number.get, words) if i is not None]
                if own:
                    found.append(np.array(own, np.int64) << 32 | len(ids))
                    ids.append(doc_id)
                    lengths.append(len(words))
                    held += len(own)
                if len(ids) >= SEGMENT_DOCS or held >= SEGMENT_TERMS:
                    yield segment(with_terms, total, ids, lengths, found)
                    with_terms = total = held = 0
                    ids, lengths, found = [], [], []
        if with_terms:
            yield segment(with_terms, total, ids, lengths, found)

    def segment(with_terms, total, ids, lengths, found):
        keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        own, first = np.unique(keys >> 32, return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([with_terms]), pa.array([total]), pa.array([ids], pa.list_(pa.int64())), list_column([np.array(lengths)], np.int64),
             pa.array([[names[i] for i in own]], pa.list_(pa.binary())), list_column([np.append(first[1:], len(keys))[:len(own)]], np.int32),
             list_column([keys & 0xFFFFFFFF], np.int32), list_column([counts], np.int32)],
            [c.split()[0] for c in SEGMENT.split(", ")])

    return materialize(map_batches(docs.select("doc_id", "text"), build, SEGMENT))


def statistics(segments: DataFrame) -> tuple[int, int, dict[bytes, int]]:
    """The number of documents with terms, that of all terms, and the weight of every indexed term."""
    docs, total = segments.agg(F.sum("with_terms"), F.sum("total")).first()
    sizes = F.transform("ends", lambda end, i: end - F.when(i == 0, 0).otherwise(F.get("ends", i - 1)))
    rows = (segments.select(F.explode(F.arrays_zip("terms", sizes.alias("n"))).alias("t"))
            .groupBy("t.terms").agg(F.sum("t.n").alias("n")).collect())  # no more rows than terms asked for
    return docs or 0, total or 0, {bytes(t): math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in rows}


def rate(segments: DataFrame, known: tuple[int, int, dict[bytes, int]], items: dict[int, list[bytes]]) -> DataFrame:
    """Turn the counts of each segment into impacts and add the joint maxima of neighbouring terms of the items.

    ``firsts`` and ``seconds`` number the terms of a pair within the segment; pairs that never meet there have 0.
    """
    n_docs, total, weight = known
    pairs: dict[bytes, set[bytes]] = {}
    for terms in items.values():
        for a, b in zip(terms, terms[1:]):
            pairs.setdefault(a, set()).add(b)

    def add(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, terms, ends, places, counts = (batch.column(c)[row].values for c in (
                    "docs", "lengths", "terms", "ends", "places", "counts"))
                places, ends = places.to_numpy(), ends.to_numpy()
                tf, starts = counts.to_numpy().astype(np.int64), np.append(0, ends)
                norm = 10 + 90 * lengths.to_numpy() * n_docs // total
                names = terms.to_pylist()
                heavy = np.repeat(np.array([weight[t] for t in names], np.int64), np.diff(starts))
                impacts = heavy * (1_000_000_000 * tf // (1000 * tf + 8 * norm[places]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([docs.to_pylist()], pa.list_(pa.int64())), pa.array([names], pa.list_(pa.binary())), list_column([ends], np.int32),
                     list_column([places], np.int32), list_column([impacts], np.int64),
                     *(list_column([c], t) for c, t in zip(joint(names, starts, places, impacts, len(docs)), (np.int32, np.int32, np.int64)))],
                    ["docs", "terms", "ends", "places", "impacts", "firsts", "seconds", "joint"])

    def joint(names, starts, places, impacts, size):
        number, own, rows = {t: i for i, t in enumerate(names)}, np.zeros(size, np.int64), []
        for a in (t for t in names if t in pairs):
            part = slice(starts[number[a]], starts[number[a] + 1])
            own[places[part]] = impacts[part]
            for b in pairs[a] & number.keys():
                other = slice(starts[number[b]], starts[number[b] + 1])
                met = own[places[other]]
                rows.append((number[a], number[b], int(np.where(met > 0, met + impacts[other], 0).max())))
            own[places[part]] = 0
        return np.array(rows, np.int64).reshape(-1, 3).T

    return map_batches(segments, add, "docs array<long>, terms array<binary>, ends array<int>, places array<int>, "
                                      "impacts array<long>, firsts array<int>, seconds array<int>, joint array<long>")


def rest_bounds(tops: list[int], together: list[int]) -> list[int]:
    """What terms i and later can add to one document at most, for every i.

    ``tops`` has each term's highest impact, ``together`` that of term i and the one after it in a document that holds both.
    """
    bounds = [0] * (len(tops) + 2)
    for i in reversed(range(len(tops))):
        bounds[i] = tops[i] + bounds[i + 1]
        if i + 1 < len(tops):
            bounds[i] = min(bounds[i], max(tops[i], tops[i + 1], together[i]) + bounds[i + 2])
    return bounds


def best_places(lists: list[tuple[np.ndarray, np.ndarray]], together: list[int], size: int, floor: int, k: int):
    """(places, scores) of all documents that can be among the k best with at least ``floor``.

    ``lists`` has the places and impacts of one term each.
    """
    bounds = rest_bounds([int(impacts.max()) for _, impacts in lists], together)
    scores, at, floor = np.zeros(size, np.int64), 0, max(floor, 1)
    while at < len(lists) and bounds[at] >= floor:
        places, impacts = lists[at]
        scores[places] += impacts
        if len(places) >= k:
            floor = max(floor, int(np.partition(scores[places], -k)[-k]))
        at += 1
    open_ = np.flatnonzero((scores > 0) & (scores + bounds[at] >= floor))
    for i in range(at, len(lists)):
        places, impacts = lists[i]
        near = np.minimum(np.searchsorted(places, open_), len(places) - 1)
        scores[open_] += np.where(places[near] == open_, impacts[near], 0)
        open_ = open_[scores[open_] + bounds[i + 1] >= floor]
    return open_, scores[open_]


def _best(segments: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame:
    """The k best documents of every item, whose terms come heaviest first, in each task's segments."""
    def answer(batches):
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        for batch in batches:
            for row in range(batch.num_rows):
                docs, ends, places, impacts, firsts, seconds, joint = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False)
                    for c in ("docs", "ends", "places", "impacts", "firsts", "seconds", "joint"))
                starts = np.append(0, ends)
                number = {t: i for i, t in enumerate(batch.column("terms")[row].as_py())}
                pairs = dict(zip(zip(firsts.tolist(), seconds.tolist()), joint.tolist()))
                tops = [int(impacts[a:b].max()) for a, b in zip(starts, ends)]
                for item, terms in items.items():
                    own = [number[t] for t in terms if t in number]
                    lists = [(places[starts[i]:ends[i]], impacts[starts[i]:ends[i]]) for i in own]
                    # a pair without stored maximum counts as its two maxima
                    together = [pairs.get((a, b), tops[a] + tops[b]) for a, b in zip(own, own[1:])]
                    known, scores = best[item]
                    found, new = best_places(lists, together, len(docs), int(scores[-1]) if len(scores) >= k else 0, k)
                    ids, scores = np.append(known, docs[found]), np.append(scores, new)
                    first = np.lexsort((ids, -scores))[:k]
                    best[item] = ids[first], scores[first]
        rows = [(item, doc, score) for item, found in best.items() for doc, score in zip(*(c.tolist() for c in found))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item_id", "doc_id", "score"])

    return map_batches(segments, answer, "item_id long, doc_id long, score long")
