"""Seeded noise for building dirty test tables from clean ones.

Draws are hashes of (seed, key, column, purpose), never ``rand()``, so the
output is the same under any partitioning or retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 2 ** 52


def uniform(seed: int, key: str, column: str, purpose: str) -> Column:
    """A uniform draw in [0, 1) fixed by seed, row key, column name and purpose."""
    h = F.xxhash64(F.lit(seed), F.col(key), F.lit(column), F.lit(purpose))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def inject_missing(df: DataFrame, key: str, cols, p: float = 0.007, seed: int = 7) -> DataFrame:
    """Each chosen cell (probability ``p``) becomes, with equal chance, itself,
    NULL, '' or 'N/A'; the key is never changed."""
    out = {}
    for c in cols:
        chosen = uniform(seed, key, c, "pick") < p
        kind = F.floor(uniform(seed, key, c, "kind") * 4)
        value = (F.when(kind == 1, F.lit(None).cast("string")).when(kind == 2, F.lit(""))
                 .when(kind == 3, F.lit("N/A")).otherwise(F.col(c)))
        out[c] = F.when(chosen, value).otherwise(F.col(c))
    return df.withColumns(out)


def swap_adjacent(value: Column, i: Column) -> Column:
    """Exchange the characters at 0-based positions i and i+1."""
    one = F.lit(1)
    return F.concat(F.substring(value, one, i), F.substring(value, i + 2, one), F.substring(value, i + 1, one),
                    F.substring(value, i + 3, F.lit(1 << 30)))


def inject_typos(df: DataFrame, key: str, cols, p: float = 0.05, seed: int = 7) -> DataFrame:
    """In a chosen value (probability ``p``, 4 characters or more) swap one
    adjacent pair of characters; shorter and NULL values never change."""
    out = {}
    for c in cols:
        v = F.col(c)
        n = F.length(v)
        chosen = v.isNotNull() & (n >= 4) & (uniform(seed, key, c, "typo") < p)
        pos = F.floor(uniform(seed, key, c, "pos") * (n - 1)).cast("int")
        out[c] = F.when(chosen, swap_adjacent(v, pos)).otherwise(v)
    return df.withColumns(out)
