"""Packing of tokenised documents into sequences of equal attention cost.

Every task packs the documents it reads, group by group, so nothing is
shuffled and a lost task only repeats its own part. Within a group the
sequences are laid out first, with exactly as many places as there are
tokens; documents then go, longest first, to the sequence whose cost is
lowest so far. The cost of a piece is linear in its tokens plus quadratic for
attention within the piece.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from claimsight.llm.words import map_batches

LINEAR, QUADRATIC = 1.0, 1 / 2048  # cost of a token, and of a pair of tokens of one piece
GROUP_TOKENS = 1 << 21  # tokens packed together; bounds a task's memory
CACHED = 500_000  # parts of words whose ids a worker remembers, about 200 bytes each
LATIN = "\u024f"  # letters up to here are single code points, in lower case too
# Byte-level models write bytes without a printable sign as the code points from 256 on.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, each distinct word encoded once.

    For tokenizers that drop white space, lower the case, split words by a pattern and apply a byte-level BPE to
    each part. Words in Latin script are split here and their parts handed to the BPE model alone; all others, and
    those that hold a special token, go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        layout = json.loads(definition)
        self.special = [t["content"] for t in layout["added_tokens"]]
        self.parts = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED:
            self.known = {}
        ids = {word: self._word(word) for word in set().union(*words)}
        return [b"".join(map(ids.__getitem__, w)) for w in words]

    def _word(self, word: str) -> bytes:
        if word.isascii() or max(word) <= LATIN:
            small = word.lower()
            if small.isalpha():
                return self.known.get(small) or self._part(small)
            if small[-1:] in (".", ",") and small[:-1].isalpha():
                return (self.known.get(small[:-1]) or self._part(small[:-1])) + self._part(small[-1])
            if not any(s in word for s in self.special):
                return b"".join(map(self._part, self.parts(small)))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        if part not in self.known:
            text = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(BYTE_SIGNS)
            self.known[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        return self.known[part]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, whose known words serve all its tasks."""
    return WordTokenizer(definition)


def sequence_sizes(tokens: int, length: int) -> np.ndarray:
    """Full sequences, then the powers of two that hold the rest without padding."""
    rest = tokens % length
    return np.array([length] * (tokens // length) + [1 << b for b in range(length.bit_length(), -1, -1) if rest >> b & 1],
                    np.int64)


def pack(sizes: np.ndarray, length: int = 2048) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts: (document, start, length, sequence, offset) of every piece.

    A document longer than a sequence is first cut into full pieces and a rest.
    Where no sequence has room for a whole piece, the roomiest takes what fits.
    """
    room = sequence_sizes(int(sizes.sum()), length)
    capacity, cost = room.copy(), np.zeros(len(room))
    pieces = [(min(length, size - start), doc, start) for doc, size in enumerate(sizes.tolist())
              for start in range(0, size, length)]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    placed = []
    for size, doc, start in pieces:
        while size:
            fits = np.where(room >= size, cost, np.inf)
            place = int(fits.argmin())
            if fits[place] == np.inf:
                place = int(room.argmax())
            part = min(size, int(room[place]))
            placed.append((doc, start, part, place, int(capacity[place] - room[place])))
            room[place] -= part
            cost[place] += LINEAR * part + QUADRATIC * part * part
            size, start = size - part, start + part
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs(doc_id, text, ...)`` into sequences of at most ``length`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space.
    A document is its ids followed by ``end_id``; a null text is empty. Returns
    one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset and, if asked for, the ids. Sequence ids are unique but
    not consecutive. No sequence needs padding except to a power of two it already has.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    names = names if with_ids else names[:-1]

    def batches_of_pieces(batches):
        words, first = shared_tokenizer(tokenizer), TaskContext.get().partitionId() << 33
        end = array("I", [end_id]).tobytes()
        ids, tokens = ([], []), 0
        for batch in batches:
            rows = batch.column("doc_id").to_pylist()
            texts = batch.column("text").to_pylist()
            for at in range(0, len(rows), 1024):
                for doc_id, found in zip(rows[at:at + 1024], words.encode([t or "" for t in texts[at:at + 1024]])):
                    ids[0].append(doc_id)
                    ids[1].append(found + end)
                    tokens += len(ids[1][-1]) // 4
                    if tokens >= GROUP_TOKENS:
                        first = yield from packed(*ids, first)
                        ids, tokens = ([], []), 0
        if tokens:
            yield from packed(*ids, first)

    def packed(doc_ids, ids, first):
        placed = pack(np.array([len(i) // 4 for i in ids]), length)
        doc, start, size, place, offset = (np.array(c, np.int64) for c in zip(*placed))
        parts = [ids[d][4 * s:4 * (s + n)] for d, s, n, *_ in placed]
        columns = [pa.array([doc_ids[d] for d in doc], pa.int64()), pa.array(start), pa.array(size),
                   pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                   pa.array([len(ids[d]) // 4 for d in doc], pa.int64()), pa.array(place + first), pa.array(offset)]
        if with_ids:
            columns.append(pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in parts], pa.list_(pa.int32())))
        for at in range(0, len(placed), 2048):
            yield pa.RecordBatch.from_arrays([c[at:at + 2048] for c in columns], names)
        return first + int(place.max()) + 1

    schema = ", ".join(f"`{n}` {'array<int>' if n == 'ids' else 'long'}" for n in names)
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), batches_of_pieces, schema)
