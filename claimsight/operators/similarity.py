"""Claim vectors and exact nearest-neighbour search.

Exact k-nearest-neighbour search by inner product is inherently quadratic, so
the work is arranged as a blocked matrix product: vectors are hashed into
blocks of bounded size, every (query block, candidate block) pair becomes one
row of a join on block number, and one Arrow-batched pandas task multiplies
the two blocks and keeps only the best candidates of each query row. A final
window keeps the global top k per query (Spark inserts a partial group limit
before that shuffle). Only k rows per query and candidate block ever leave a
task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import l2_normalize, norm
from ..session import materialize, ship_library

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("neighbor_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("score_key", T.DoubleType()),
])


def vector_of_record(vectors: DataFrame, key: str = "claim_id") -> DataFrame:
    """One unit vector per claim from its latest stored chunk vectors.

    Per claim, only rows of its latest ``embedded_at`` count; repeated copies of
    a chunk count once; the chunk vectors are averaged element-wise and scaled
    to unit length (a zero vector stays zero). A claim whose latest version
    has no vector, or chunk vectors of different lengths, gets no row.

    Two aggregations, chunks per (claim, version) and the latest version per
    claim, after one shuffle by claim that carries the vectors as stored.
    """
    chunk = F.when(F.col("embedding").isNotNull(), F.struct(F.col("chunk"), F.col("embedding").alias("v")))
    per_version = (vectors.select(key, "embedded_at", "chunk", "embedding").repartition(key).groupBy(key, "embedded_at")
                   .agg(F.collect_set(chunk).alias("chunks")))
    latest = (per_version.groupBy(key)
              .agg(F.max(F.struct("embedded_at", "chunks")).alias("latest"))
              .select(key, F.array_sort("latest.chunks").alias("chunks")))
    vecs = F.transform("chunks", lambda s: s["v"].cast("array<double>"))
    dims = F.size(F.element_at(vecs, 1))
    same_length = F.forall(vecs, lambda v: F.size(v) == dims)
    n = F.size(vecs)
    mean = F.transform(F.sequence(F.lit(0), dims - 1),
                       lambda i: F.aggregate(vecs, F.lit(0.0), lambda acc, v: acc + F.element_at(v, i + 1)) / n)
    out = (latest.filter((F.size("chunks") > 0) & same_length)
           .select(key, F.when(dims > 0, l2_normalize(mean)).otherwise(F.array().cast("array<double>"))
                   .alias("embedding")))
    return out


def vector_quality(vectors: DataFrame, known_keys: DataFrame, key: str = "claim_id") -> DataFrame:
    """Count stored vectors failing each check: null, wrong_length, zero,
    not_unit, orphan (key unknown to ``known_keys``) and repeated rows."""
    emb = F.col("embedding")
    sizes = (vectors.filter(emb.isNotNull()).groupBy(F.size(emb).alias("len")).count()
             .orderBy(F.col("count").desc(), F.col("len").asc()).limit(1).collect())
    mode_len = sizes[0]["len"] if sizes else None
    is_zero = F.forall(emb, lambda x: x == 0)
    n = norm(emb)
    checks = vectors.agg(
        F.count(F.when(emb.isNull(), 1)).alias("null"),
        F.count(F.when(emb.isNotNull() & (F.size(emb) != F.lit(mode_len)), 1)).alias("wrong_length"),
        F.count(F.when(emb.isNotNull() & is_zero, 1)).alias("zero"),
        F.count(F.when(emb.isNotNull() & ~is_zero & (F.abs(n - 1.0) > 0.001), 1)).alias("not_unit"),
    )
    ids = known_keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    orphan = vectors.select(key).join(ids, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan"))
    repeated = (vectors.groupBy(key, "chunk", "embedded_at").count().filter("count > 1")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("repeated")))
    names = ["null", "wrong_length", "zero", "not_unit"]
    long_checks = checks.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in names])).alias("c"))
    parts = [long_checks.select("c.*"),
             orphan.select(F.lit("orphan").alias("check"), F.col("orphan").cast("long").alias("rows")),
             repeated.select(F.lit("repeated").alias("check"), F.col("repeated").alias("rows"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _blocks(df: DataFrame, sizes: DataFrame, groups: list[str], prefix: str) -> DataFrame:
    """Deal vectors into hash blocks within their group: ids plus a flat
    row-major matrix per block. ``sizes`` holds the number of blocks per group."""
    rows = F.array_sort(F.collect_list(F.struct("id", "v")))
    dealt = df.join(sizes, groups).withColumn("blk", F.pmod(F.xxhash64("id"), F.col("blocks")))
    return (dealt.groupBy("blk", *groups).agg(rows.alias("rows"))
            .select(F.col("blk").alias(f"{prefix}_blk"), *groups,
                    F.transform("rows", lambda r: r["id"]).alias(f"{prefix}_ids"),
                    F.flatten(F.transform("rows", lambda r: r["v"])).alias(f"{prefix}_mat")))


def _block_counts(df: DataFrame, groups: list[str], block_rows: int) -> DataFrame:
    return df.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))


def _best_per_row(scores: np.ndarray, k: int):
    """Candidates that can be among the ``k`` best of each row once scores are
    rounded to 6 decimals: everything within 2e-6 of the k-th best raw score
    (rounding can only reorder scores that close). Returns row, column and
    rounded score arrays; -inf entries are never candidates."""
    nc = scores.shape[1]
    kk = min(k, nc)
    thr = np.partition(scores, nc - kk, axis=1)[:, nc - kk]
    rows_i, cols_j = np.nonzero((scores >= (thr - 2e-6)[:, None]) & np.isfinite(scores))
    return rows_i, cols_j, np.round(scores[rows_i, cols_j], 6)


def _first_per_row(rows_i, cols_j, keys, c_rank, k: int):
    """Keep the first ``k`` per row by rounded score descending, then id."""
    if not len(rows_i):
        return rows_i, cols_j, keys
    order = np.lexsort((c_rank[cols_j], -keys, rows_i))
    rows_i, cols_j, keys = rows_i[order], cols_j[order], keys[order]
    first = np.r_[True, rows_i[1:] != rows_i[:-1]]
    group_start = np.maximum.accumulate(np.where(first, np.arange(len(rows_i)), 0))
    keep = (np.arange(len(rows_i)) - group_start) < k
    return rows_i[keep], cols_j[keep], keys[keep]


def _top_rows(scores, q_ids, c_ids, k: int, exclude_self: bool) -> pd.DataFrame:
    nc = len(c_ids)
    if exclude_self:
        c_pos = {cid: j for j, cid in enumerate(c_ids)}
        for i, qid in enumerate(q_ids):
            j = c_pos.get(qid)
            if j is not None:
                scores[i, j] = -np.inf
    rows_i, cols_j, keys = _best_per_row(scores, k)
    c_rank = np.empty(nc, dtype=np.int64)
    c_rank[np.argsort(c_ids.astype(str), kind="stable")] = np.arange(nc)
    rows_i, cols_j, keys = _first_per_row(rows_i, cols_j, keys, c_rank, k)
    return pd.DataFrame({
        "query_id": q_ids[rows_i].astype(str),
        "neighbor_id": c_ids[cols_j].astype(str),
        "score": scores[rows_i, cols_j],
        "score_key": keys,
    })


def _pair_top_k(k: int, exclude_self: bool, mirror: bool = False):
    """Per block pair, the best candidates of each query row; with ``mirror``
    (a self-join computed for one triangle of block pairs) also the best of
    each candidate row against the query block, from the same product."""
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                q_ids = np.asarray(row.q_ids, dtype=object)
                c_ids = np.asarray(row.c_ids, dtype=object)
                nq, nc = len(q_ids), len(c_ids)
                if nq == 0 or nc == 0:
                    continue
                dims = len(row.q_mat) // nq
                q = np.asarray(row.q_mat, dtype=np.float64).reshape(nq, dims)
                c = np.asarray(row.c_mat, dtype=np.float64).reshape(nc, dims)
                scores = q @ c.T
                other = scores.T.copy() if mirror and row.q_blk != row.c_blk else None
                out.append(_top_rows(scores, q_ids, c_ids, k, exclude_self))
                if other is not None:
                    out.append(_top_rows(other, c_ids, q_ids, k, exclude_self))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def knn_join(queries: DataFrame, candidates: DataFrame, k: int = 5, key: str = "claim_id",
             vec: str = "embedding", exclude_self: bool = True, block_rows: int = 4096,
             part: str | None = None) -> DataFrame:
    """Exact top-``k`` candidates per query row by inner product.

    Returns (query key, rank, neighbor_id, score): ordered by score rounded to
    6 decimals descending, then neighbour id ascending; fewer than ``k`` when
    fewer candidates exist. With ``exclude_self`` a row never neighbours its
    own key. Keys must be unique on each side. With ``part``, candidates are
    only those sharing the query's value of that column, or one of its values
    if it is an array.

    Vectors are only compared with others of their length; null and empty ones
    have no neighbours. Every group (vector length, and value of ``part``) is
    dealt into blocks of about ``block_rows`` vectors, so a small group is one
    block and work per task is bounded by two blocks. A self-join compares each
    block with itself where it is made; only groups of several blocks are joined.
    """
    groups = ["dims", part] if part else ["dims"]

    def vectors(df: DataFrame) -> DataFrame:
        v = F.col(vec).cast("array<double>")
        rows = df.select(F.col(key).cast("string").alias("id"), v.alias("v"), F.size(v).alias("dims"), *groups[1:])
        stored = materialize(rows.where("dims > 0"))
        return stored.withColumn(part, F.explode(part)) if part and isinstance(df.schema[part].dataType, T.ArrayType) else stored

    q = vectors(queries)
    self_join = candidates is queries
    c = q if self_join else vectors(candidates)
    q_sizes = _block_counts(q, groups, block_rows)
    q_blocks = _blocks(q, q_sizes, groups, "q")
    c_blocks = _blocks(c, q_sizes if self_join else _block_counts(c, groups, block_rows), groups, "c")
    # Each candidate block is listed once per query block of its group. A
    # self-join needs only one triangle; each product serves both blocks.
    c_blocks = c_blocks.join(q_sizes, groups).withColumn("q_blk", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    columns = ["q_blk", "c_blk", "q_ids", "q_mat", "c_ids", "c_mat"]
    if self_join:
        alone = q_blocks.select(*[F.col(c.replace("c_", "q_")).alias(c) for c in columns])
        several = q_blocks.join(q_sizes.where("blocks > 1").drop("blocks"), groups, "left_semi")
        pairs = alone.unionByName(several.join(c_blocks.filter(F.col("q_blk") < F.col("c_blk")), ["q_blk", *groups]).select(*columns))
    else:
        pairs = q_blocks.join(c_blocks, ["q_blk", *groups]).select(*columns)
    ship_library(pairs.sparkSession)
    partial = pairs.mapInPandas(_pair_top_k(k, exclude_self, mirror=self_join), NEIGHBOR_SCHEMA)
    return top_k_per_query(partial, k, key)


def top_k_per_query(partial: DataFrame, k: int, key: str) -> DataFrame:
    """Merge per-block candidates into the global top ``k`` of each query."""
    w = Window.partitionBy("query_id").orderBy(F.col("score_key").desc(), F.col("neighbor_id").asc())
    # dealt out by query once, which serves both steps
    ranked = (partial.repartition("query_id").dropDuplicates(["query_id", "neighbor_id"])
              .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))
    return ranked.select(F.col("query_id").alias(key), F.col("rank").cast("int"), "neighbor_id", "score")


def simhash_buckets(vec: str, dims: int, tables: int, bits: int, seed: int = 7) -> list:
    """One bucket column per hash table: sign bits of ``bits`` random hyperplanes.

    Vectors at a small angle agree on most signs, so they tend to share a
    bucket in at least one table. The hyperplanes are ``tables x bits x dims``
    numbers, independent of the row count.
    """
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((tables, bits, dims))
    cols = []
    for t in range(tables):
        code = F.lit(0).cast("long")
        for b in range(bits):
            plane = F.array(*[F.lit(float(x)) for x in planes[t, b]])
            dot = F.aggregate(F.zip_with(F.col(vec), plane, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
            code = code * 2 + F.when(dot >= 0, 1).otherwise(0)
        cols.append(code)
    return cols


def approx_knn(vectors: DataFrame, k: int = 5, key: str = "claim_id", vec: str = "embedding",
               tables: int = 4, bucket_rows: int = 512, block_rows: int = 4096, seed: int = 7) -> DataFrame:
    """Approximate top-``k`` neighbours: exact search inside SimHash buckets.

    Each of ``tables`` hash tables splits the vectors into about
    n / ``bucket_rows`` buckets; the exact blocked search runs within every
    bucket (never all pairs as rows), and the best of all tables are merged
    into one top-``k`` per vector. Work grows with n times the bucket size
    instead of n squared. Vectors are stored once, with their bucket in every table.
    """
    vectors = materialize(vectors.select(key, vec))
    lengths = vectors.groupBy(F.size(vec).alias("d")).count().filter("d > 0").orderBy(F.desc("count"), "d").first()
    if not lengths:
        return knn_join(vectors, vectors, k=k, key=key, vec=vec)
    dims = lengths["d"]  # vectors of another length share one bucket per table
    bits = max(1, math.ceil(math.log2(max(2, lengths["count"] / bucket_rows))))
    buckets = F.array(*[code * tables + t for t, code in enumerate(simhash_buckets(vec, dims, tables, bits, seed))])
    hashed = vectors.select(key, vec, buckets.alias("bucket"))
    return knn_join(hashed, hashed, k=k, key=key, vec=vec, block_rows=block_rows, part="bucket")
