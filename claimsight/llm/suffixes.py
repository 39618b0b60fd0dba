"""Removal of long passages that occur more than once, found with a family of suffix arrays.

A suffix is kept if the hash of its first bytes is the smallest within some
window of the length searched for. Equal windows keep the same suffix, so two
equal passages always share the beginning of a kept one. The suffixes of a new
batch are put in order and scanned side by side with the arrays that exist; two
arrays of one size are merged before the next batch arrives, so a suffix is
rewritten only as often as the number of batches doubles.

Shared beginnings only show where to look. There the windows themselves are
compared, with all others around the same beginning. Groups too large for one
task are compared in parts, whose distinct windows are then counted together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from claimsight.llm.words import MULTIPLIER, list_column, map_batches, scramble, texts
from claimsight.session import materialize

HEAD = 64  # bytes by which suffixes are compared
PLAIN = 16  # bytes stored as they are; a hash of the first HEAD bytes stands for the rest
SLICE = 1 << 20  # windows hashed at a time
LONGEST = 1024  # windows around one suffix; repetitive text is cut into several
PART = 4096  # suffixes of one beginning compared in one go
COMPARED_BYTES = 4 << 20
BYTE_CODES = np.random.default_rng(400).integers(0, 1 << 64, (2, 256), np.uint64)


def run_hashes(data: np.ndarray, length: int, code: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` bytes, put together from runs of 1, 2, 4, ... bytes."""
    hashes, total, size, done = BYTE_CODES[code][data], np.zeros(len(data) - length + 1, np.uint64), 1, 0
    while size <= length:
        if length & size:
            total = total * MULTIPLIER + hashes[done:done + len(total)]
            done += size
        if 2 * size <= length:
            hashes = scramble(hashes[:-size]) * MULTIPLIER + hashes[size:]
        size *= 2
    return scramble(total)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def kept_suffixes(data: bytes, ends: np.ndarray, length: int):
    """The suffixes kept of texts that lie one after another in ``data`` and end at ``ends``.

    Yields (text number, first window, last window, beginnings), where the windows that keep a suffix start
    from ``first`` to ``last`` within the text.
    """
    data, starts, size = np.frombuffer(data, np.uint8), np.append(0, ends[:-1]), min(HEAD, length)
    held = np.flatnonzero(ends - starts >= length)
    for base in range(0, len(data) - length + 1, SLICE):
        part = data[base:base + SLICE + length - 1]
        hashes, place = run_hashes(part, size), np.uint64((1 << 22) - 1)
        at = lowest(hashes & ~place | np.arange(len(hashes), dtype=np.uint64), length - size + 1) & place
        at = at.astype(np.int64)
        low, high = np.maximum(starts[held] - base, 0), np.minimum(ends[held] - length + 1 - base, len(at))
        inside = low < high
        docs, low, high = held[inside], low[inside], high[inside]
        if not len(docs):
            continue
        own = hashes[at]
        edges = np.unique(np.concatenate([np.flatnonzero(own[1:] != own[:-1]) + 1, low, high]))
        # windows around one beginning at several places may equal each other: cut off those of the first place, so that it counts twice
        moved = np.setdiff1d(np.flatnonzero((own[1:] == own[:-1]) & (at[1:] != at[:-1])) + 1, edges, assume_unique=True)
        edges = np.union1d(edges, moved[np.unique(np.searchsorted(edges, moved), return_index=True)[1]])
        text = np.searchsorted(low, edges, "right") - 1
        valid = np.flatnonzero((text >= 0) & (edges < high[text]))
        first, after, text = edges[valid], edges[np.minimum(valid + 1, len(edges) - 1)], text[valid]
        pieces = (after - first - 1) // LONGEST + 1
        rank = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        head = np.repeat(at[first], pieces)
        first, after, text = (np.repeat(c, pieces) for c in (first, after, text))
        first = first + rank * LONGEST
        shift = base - starts[docs[text]]
        heads = np.hstack([part[head[:, None] + np.arange(min(PLAIN, size))], hashes[head].view(np.uint8).reshape(-1, 8)])
        yield docs[text], first + shift, np.minimum(first + LONGEST, after) - 1 + shift, heads


def _bytes_column(rows: np.ndarray) -> pa.Array:
    """An Arrow column of the rows of a byte matrix."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(key, first, last, head) of the suffixes kept of ``docs(key, text)``."""
    def find(batches):
        for batch in batches:
            found, keys = texts(batch), batch.column("key")
            for text, first, last, heads in kept_suffixes(b"".join(found), np.cumsum([len(t) for t in found]), length):
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(text)), pa.array(first), pa.array(last), _bytes_column(heads)],
                                                 ["key", "first", "last", "head"])

    return map_batches(docs.select("key", "text"), find, "key binary, first long, last long, head binary")


class SuffixFamily:
    """Suffix arrays of the batches added so far, each at least twice as large as the next.

    An array holds every beginning once, with its number of suffixes, in order within each partition.
    """

    def __init__(self):
        self.arrays: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Add ``batch(head, ...)``; returns (head, n) for its beginnings that now occur more than once.

        ``n`` counts the suffixes of the batch and of the array where they met.
        """
        while len(self.arrays) > 1 and self.arrays[-1][0] == self.arrays[-2][0]:
            (size, one), (_, other) = self.arrays.pop(), self.arrays.pop()
            self.arrays.append((2 * size, self._ordered(one.unionByName(other))))
        new = self._ordered(batch.select("head", F.lit(1).cast("long").alias("n")))
        met = [new.join(old.withColumnRenamed("n", "before"), "head").select("head", (F.col("n") + F.col("before")).alias("n"))
               for _, old in self.arrays]
        self.arrays.append((1, new))
        return reduce(DataFrame.unionByName, met, new.where("n > 1"))

    @staticmethod
    def _ordered(suffixes: DataFrame) -> DataFrame:
        return materialize(suffixes.groupBy("head").agg(F.sum("n").alias("n")).sortWithinPartitions("head"))


def repeated_windows(data: bytes, sizes: np.ndarray, length: int):
    """Compare all windows of the pieces of text in ``data``.

    Returns, in order of their hashes: where the windows start, both hashes, and whether each equals the one before it.
    """
    ends = np.cumsum(sizes)
    starts = np.ones(len(data) - length + 1, bool)
    for end in ends[:-1]:
        starts[max(end - length + 1, 0):end] = False
    starts = np.flatnonzero(starts)
    array = np.frombuffer(data, np.uint8)
    one, two = (run_hashes(array, length, code)[starts] for code in (0, 1))
    order = np.argsort(one)
    same = (one[order][1:] == one[order][:-1])
    if (two[order][1:] != two[order][:-1])[same].any():
        order = np.lexsort((two, one))
        same = one[order][1:] == one[order][:-1]
    one, two = one[order], two[order]
    return starts[order], one, two, np.append(False, same & (two[1:] == two[:-1]))


NUMBERS = ["starts", "stops", "ones", "twos", "counts"]
PACKED = f"group long, bucket long, {', '.join(f'{c} array<long>' for c in NUMBERS)}, keys array<binary>"


def _packed(group: int, bucket: int, keys: pa.Array, **columns: np.ndarray) -> pa.RecordBatch:
    """One row of PACKED; columns left out are empty."""
    lists = [list_column([columns.get(c, np.zeros(0))], np.int64) for c in NUMBERS]
    keys = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
    return pa.RecordBatch.from_arrays([pa.array([group]), pa.array([bucket]), *lists, keys],
                                      ["group", "bucket", *NUMBERS, "keys"])


def _grouped(df: DataFrame, by: tuple[str, str], size, handle, schema) -> DataFrame:
    """Call ``handle`` with lists of rows that hold all rows equal in ``by`` together, and more of them up to COMPARED_BYTES."""
    def run(batches):
        rows, total, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                group = row[by[0]], row[by[1]]
                if total >= COMPARED_BYTES and group != last:
                    yield from handle(rows)
                    rows, total = [], 0
                rows.append(row)
                total, last = total + size(row), group
        if rows:
            yield from handle(rows)

    return map_batches(df.repartition(*by).sortWithinPartitions(*by), run, schema)


def _compare(pieces: DataFrame, length: int) -> DataFrame:
    """Compare the windows of pieces of text with the same group and part.

    Rows with ``stops`` list spans of repeated windows. Where a group has several parts, the distinct windows
    of each are passed on with their hashes and counts, in as many buckets as there are parts.
    """
    def spans(rows):
        sizes = np.array([len(r["piece"]) for r in rows])
        at, one, two, again = repeated_windows(b"".join(r["piece"] for r in rows), sizes, length)
        ends = np.cumsum(sizes)
        repeated = np.zeros(ends[-1] + 1, bool)
        repeated[at[again]] = repeated[at[np.append(again[1:], False)]] = True
        keys, shift = pa.array([r["key"] for r in rows], pa.binary()), np.array([r["first"] for r in rows]) - (ends - sizes)
        edges = np.flatnonzero(np.diff(repeated, prepend=False))
        first, after = edges[::2], edges[1::2]
        piece = np.searchsorted(ends, first, "right")
        yield _packed(rows[0]["group"], -1, keys.take(pa.array(piece)), starts=first + shift[piece],
                      stops=after - 1 + length + shift[piece])
        groups, parts = (np.array([r[c] for r in rows]) for c in ("group", "parts"))
        if (parts == 1).all():
            return
        distinct = np.flatnonzero(~again)
        counts, at = np.diff(np.append(distinct, len(again))), at[distinct]
        piece = np.searchsorted(ends, at, "right")
        bucket = (one[distinct] % parts[piece].astype(np.uint64)).astype(np.int64)
        order = np.lexsort((bucket, groups[piece]))
        order = order[parts[piece][order] > 1]
        group, bucket = groups[piece][order], bucket[order]
        for own in np.split(np.arange(len(order)), np.flatnonzero((np.diff(group) != 0) | (np.diff(bucket) != 0)) + 1):
            some = order[own]
            yield _packed(int(group[own[0]]), int(bucket[own[0]]), keys.take(pa.array(piece[some])),
                          starts=(at + shift[piece])[some], ones=one[distinct][some].view(np.int64),
                          twos=two[distinct][some].view(np.int64), counts=counts[some])

    return _grouped(pieces, ("group", "part"), lambda row: len(row["piece"]), spans, PACKED)


def _meet(compared: DataFrame, length: int) -> DataFrame:
    """(key, start, stop) of all spans, with those of windows that occur once in a part but also in another part."""
    def spans(rows):
        for row in (r for r in rows if r["bucket"] < 0):
            yield result(row["keys"], row["starts"], row["stops"])
        rows = [r for r in rows if r["bucket"] >= 0]
        if rows:
            start, one, two, n = (np.concatenate([r[c] for r in rows]) for c in ("starts", "ones", "twos", "counts"))
            keys = [k for r in rows for k in r["keys"]]
            order = np.lexsort((two, one))
            same = (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
            found = order[(np.append(same, False) | np.append(False, same)) & (n[order] == 1)]
            yield result([keys[i] for i in found], start[found], start[found] + length)

    def result(keys, starts, stops):
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())],
                                          ["key", "start", "stop"])

    return _grouped(compared, ("group", "bucket"), lambda row: 64 * len(row["starts"]), spans, "key binary, start long, stop long")


def shared_spans(docs: DataFrame, chosen: DataFrame, length: int, batches: int) -> DataFrame:
    """(key, spans) of the texts of ``docs(key, text, ...)`` that have a window of ``length`` bytes in common with another place.

    Only texts in ``chosen(key)`` count.
    """
    found = materialize(suffixes(docs, length).join(chosen.select("key"), "key", "left_semi"))
    family, shared = SuffixFamily(), []
    batch = F.pmod(F.xxhash64("key"), F.lit(batches))
    for number in range(batches):
        shared.append(family.add(found.where(batch == number)))
    shared = reduce(DataFrame.unionByName, shared).groupBy("head").agg(F.ceil(F.sum("n") / PART).alias("parts"))
    places = found.join(shared, "head").select("key", F.struct(
        F.xxhash64("head").alias("group"), F.pmod(F.xxhash64("key", "first"), F.col("parts")).alias("part"), "parts",
        "first", "last").alias("place"))
    places = places.groupBy("key").agg(F.collect_list("place").alias("places"))

    def cut(batches):
        for batch in batches:
            rows = [(key, p["group"], p["part"], p["parts"], p["first"], text[p["first"]:p["last"] + length])
                    for key, text, places in zip(batch.column("key").to_pylist(), texts(batch), batch.column("places").to_pylist())
                    for p in places or []]
            for at in range(0, len(rows), 4096):
                columns = zip(zip(*rows[at:at + 4096]), (pa.binary(), *(pa.int64(),) * 4, pa.binary()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns],
                                                 ["key", "group", "part", "parts", "first", "piece"])

    # all columns and a left join, as in the last step, so that both share one shuffle of the texts
    pieces = map_batches(docs.join(places, "key", "left"), cut,
                         "key binary, group long, part long, parts long, first long, piece binary")
    return (_meet(_compare(pieces, length), length).groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans")))


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ordered spans with those that touch put together."""
    joined: list[tuple[int, int]] = []
    for start, stop in spans:
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(stop, joined[-1][1])
        else:
            joined.append((start, stop))
    return joined


def remove_shared(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start anywhere else, in the same or another text.

    Returns one row per row of ``docs(doc_id, text, ...)``: doc_id, n_bytes, n_removed,
    n_spans (runs removed) and kept, the remaining bytes, which may end within a
    character. Texts are UTF-8; null counts as empty. Of a text that occurs more than once
    nothing is left, if it is long enough, whether its rows have the same doc_id or not.
    ``batches`` is how many batches the documents are added in.
    """
    text = F.coalesce("text", F.lit(""))
    digest = lambda *columns: F.unhex(F.md5(F.concat_ws(":", *columns)))
    rows = docs.select("doc_id", text.alias("text"), digest(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), text).alias("key"))
    firsts = (rows.where(F.octet_length("text") >= length).groupBy(digest(F.col("text")).alias("digest"))
              .agg(F.min("key").alias("key"), (F.count("*") > 1).alias("copied")).select("key", "copied"))
    firsts = materialize(firsts)
    spans = shared_spans(rows, firsts, length, batches)
    known = firsts.join(spans, "key", "left")

    def cut(batches):
        for batch in batches:
            found = []
            for content, copied, spans in zip(texts(batch), batch.column("copied").to_pylist(), batch.column("spans").to_pylist()):
                # a long text without row of its own is a copy of another
                whole = len(content) >= length and copied is not False
                gone = [(0, len(content))] if whole else joined_spans([(s["start"], s["stop"]) for s in spans or []])
                edges = [0, *(e for span in gone for e in span), len(content)]
                left = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
                found.append((len(content), len(content) - len(left), len(gone), left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(),) * 3 + (pa.binary(),)))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return map_batches(rows.join(known, "key", "left").select("doc_id", "text", "copied", "spans"), cut, schema.add("kept", "binary"))
