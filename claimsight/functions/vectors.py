"""Vector expressions on ``array<double>`` columns (JVM higher-order functions)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(v) -> Column:
    """Euclidean norm; NULL for a NULL vector, 0 for an empty one."""
    v = _c(v)
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _unit(a: Column) -> Column:
    n = norm(a)
    return F.transform(a, lambda x: F.when(n > 0, x.cast("double") / n).otherwise(x.cast("double")))


def l2_normalize(v) -> Column:
    """Scale to unit length; a zero or empty vector stays as it is, NULL stays NULL.

    The input expression is evaluated once per row (wrapped as the single
    element of an array), so an expensive vector expression is not
    recomputed for its norm or for every element.
    """
    return F.element_at(F.transform(F.array(_c(v)), _unit), 1)


def mean_pool(token_vectors, mask) -> Column:
    """Masked mean of token vectors (``array<array<double>>`` and ``array<int>``),
    the divisor floored at 1e-9, as sentence encoders pool their token outputs."""
    tv, m = _c(token_vectors), _c(mask)
    dims = F.size(F.element_at(tv, 1))
    weight = F.greatest(F.aggregate(m, F.lit(0.0), lambda acc, x: acc + x.cast("double")), F.lit(1e-9))
    weighted = F.zip_with(tv, m, lambda v, w: F.transform(v, lambda x: x * w.cast("double")))
    summed = F.transform(F.sequence(F.lit(0), dims - 1),
                         lambda i: F.aggregate(weighted, F.lit(0.0), lambda acc, v: acc + F.element_at(v, i + 1)))
    return F.when(dims > 0, F.transform(summed, lambda x: x / weight))


def inner_product(a, b) -> Column:
    """Sum of element-wise products, accumulated left to right."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def md5_uint32(c) -> Column:
    """The first 8 hex digits of the lower-case hex MD5 of ``c``, as an unsigned integer."""
    return F.conv(F.substring(F.md5(_c(c)), 1, 8), 16, 10).cast("long")


def _hash_texts(texts, dim: int):
    import hashlib

    import regex

    token = regex.compile(r"[\p{L}\p{N}]+")
    out = []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        counts = [0.0] * dim
        for tok in token.findall(text.lower()):
            counts[int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % dim] += 1.0
        size = sum(x * x for x in counts) ** 0.5
        out.append([x / size for x in counts] if size > 0 else counts)
    return out


def hashed_text_vector(text, dim: int = 64) -> Column:
    """Bag-of-words vector: lower-case, split into runs of letters and digits,
    count each token into bucket md5(token) mod ``dim``, scale to unit length.

    A lexical (not semantic) encoder that needs no model files, so it runs
    anywhere and sends nothing off the cluster. Tokenising and hashing run in
    an Arrow-batched pandas function: the same work as JVM array lambdas, which
    run interpreted, at a fraction of the cost.
    """
    from pyspark.sql import SparkSession
    from pyspark.sql.functions import pandas_udf

    from ..session import ship_library

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_library(active)

    @pandas_udf("array<double>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_hash_texts(texts.tolist(), dim))

    return encode(_c(text))
