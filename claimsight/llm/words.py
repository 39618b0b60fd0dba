"""Word splitting and 64-bit window hashes shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from claimsight.session import ship_library

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses no bits


def map_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def word_hashes(words: Iterable[bytes | str], count: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, count)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * MULTIPLIER + hashes[i:i + n]
    return scramble(total)


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value, so that smallest values are a fair sample."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def document_key(id_column: Column, text: Column) -> Column:
    """The document's id; without one, a number from its text that lies above ordinary ids."""
    return F.coalesce(id_column.cast("long"),
                      F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62)))


def list_column(arrays: list[np.ndarray], dtype) -> pa.ListArray:
    """An Arrow list column out of numpy arrays, without Python objects per element."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int64)
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(dtype, copy=False)))


def list_values(column: pa.Array) -> Iterator[np.ndarray]:
    """The numpy array of each row of an Arrow list column; null counts as empty."""
    for row in column:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int64)
