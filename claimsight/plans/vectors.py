"""Jobs over stored claim vectors: the vector of record, checks, scaling and
exact neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import l2_normalize, mean_pool
from ..operators.neighbors import pruned_knn_join
from ..operators.similarity import approx_knn, vector_of_record, vector_quality
from ..session import materialize
from ..sources.tables import read_table
from . import sqltext as q
from .cleaning import normalized_claims

VECTOR_OF_RECORD_CTES = (
    "latest AS (SELECT claim_id, max(embedded_at) AS ts FROM claim_vectors GROUP BY claim_id), "
    "ch AS (SELECT DISTINCT v.claim_id, v.chunk, v.embedding FROM claim_vectors v JOIN latest l "
    "ON v.claim_id = l.claim_id AND v.embedded_at = l.ts WHERE v.embedding IS NOT NULL), "
    "g AS (SELECT claim_id, list(embedding::DOUBLE[] ORDER BY chunk) AS vs FROM ch GROUP BY claim_id "
    "HAVING min(len(embedding)) = max(len(embedding))), "
    "m AS (SELECT claim_id, list_transform(range(1, len(vs[1]) + 1), lambda i: "
    "list_sum(list_transform(vs, lambda v: v[i])) / len(vs)) AS mean FROM g), "
    "nm AS (SELECT claim_id, mean, sqrt(list_sum(list_transform(mean, lambda x: x * x))) AS nrm FROM m), "
    "vor AS (SELECT claim_id, CASE WHEN nrm > 0 THEN list_transform(mean, lambda x: x / nrm) "
    "ELSE mean END AS embedding FROM nm)"
)

CLAIM_VECTOR_OF_RECORD_SQL = f"WITH {VECTOR_OF_RECORD_CTES} SELECT claim_id, embedding FROM vor"


def vectors_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_of_record(read_table(spark, data_dir, "claim_vectors"))


def claim_vector_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current unit vector per claim, averaged over its latest chunks."""
    return vectors_of_record(spark, data_dir)


def claim_vector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors failing each quality check, one row per check."""
    vectors = read_table(spark, data_dir, "claim_vectors")
    known = normalized_claims(spark, data_dir).select("claim_id")
    return vector_quality(vectors, known)


CLAIM_VECTOR_QUALITY_SQL = (
    f"WITH {q.normalized_claims_cte()}, "
    "lens AS (SELECT len(embedding) AS l, count(*) AS n FROM claim_vectors WHERE embedding IS NOT NULL "
    "GROUP BY 1 ORDER BY n DESC, l ASC LIMIT 1), "
    "x AS (SELECT embedding AS e, sqrt(list_sum(list_transform(embedding, lambda v: v::DOUBLE * v::DOUBLE))) AS nrm, "
    "list_bool_and(list_transform(embedding, lambda v: v = 0)) AS z FROM claim_vectors), "
    "rep AS (SELECT count(*) AS n FROM claim_vectors GROUP BY claim_id, chunk, embedded_at HAVING count(*) > 1) "
    "SELECT 'null' AS \"check\", count(*) FILTER (WHERE e IS NULL)::BIGINT AS rows FROM x UNION ALL "
    "SELECT 'wrong_length', count(*) FILTER (WHERE e IS NOT NULL AND len(e) <> (SELECT l FROM lens))::BIGINT FROM x "
    "UNION ALL SELECT 'zero', count(*) FILTER (WHERE e IS NOT NULL AND coalesce(z, true))::BIGINT FROM x UNION ALL "
    "SELECT 'not_unit', count(*) FILTER (WHERE e IS NOT NULL AND NOT coalesce(z, true) AND abs(nrm - 1) > 0.001)"
    "::BIGINT FROM x UNION ALL "
    "SELECT 'orphan', count(*)::BIGINT FROM claim_vectors WHERE claim_id NOT IN "
    "(SELECT claim_id FROM norm WHERE claim_id IS NOT NULL) UNION ALL "
    "SELECT 'repeated', coalesce(sum(n), 0)::BIGINT FROM rep"
)


L2_NORMALIZE_VECTORS_SQL = (
    "WITH x AS (SELECT claim_id, chunk, embedded_at, embedding::DOUBLE[] AS e FROM claim_vectors), "
    "y AS (SELECT *, sqrt(list_sum(list_transform(e, lambda v: v * v))) AS nrm FROM x) "
    "SELECT claim_id, chunk, embedded_at, CASE WHEN nrm > 0 THEN list_transform(e, lambda v: v / nrm) "
    "ELSE e END AS embedding FROM y"
)


def l2_normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored vector scaled to unit length (zero, empty and NULL unchanged)."""
    vectors = read_table(spark, data_dir, "claim_vectors", ["claim_id", "chunk", "embedded_at", "embedding"])
    return vectors.select("claim_id", "chunk", "embedded_at", l2_normalize("embedding").alias("embedding"))


CLAIM_NEIGHBORS_SQL = (
    f"WITH {VECTOR_OF_RECORD_CTES}, pairs AS (SELECT a.claim_id, b.claim_id AS neighbor_id, "
    "list_inner_product(a.embedding, b.embedding) AS score FROM vor a JOIN vor b ON a.claim_id <> b.claim_id), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY round(score, 6) DESC, neighbor_id) AS rk "
    "FROM pairs) SELECT claim_id, CAST(rk AS INTEGER) AS rank, neighbor_id, score FROM r WHERE rk <= 5"
)


def claim_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar other claims of every claim with a vector."""
    vecs = vectors_of_record(spark, data_dir)
    return pruned_knn_join(vecs, vecs, k=k)


def approx_claim_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate ``k`` most similar claims per claim, for tables where the
    exact quadratic search is too costly: exact search within SimHash buckets
    of several hash tables, merged."""
    return approx_knn(vectors_of_record(spark, data_dir), k=k)


SEARCH_CLAIMS_BY_QUESTION_SQL = (
    f"WITH {VECTOR_OF_RECORD_CTES}, "
    "t AS (SELECT question_id, list(state::DOUBLE[] ORDER BY position) AS vs FROM question_tokens WHERE attended "
    "AND len(state) > 0 AND list_bool_and(list_transform(state, lambda x: x IS NOT NULL AND isfinite(x))) "
    "GROUP BY question_id HAVING min(len(state)) = max(len(state))), "
    "tm AS (SELECT question_id, list_transform(range(1, len(vs[1]) + 1), lambda i: "
    "list_sum(list_transform(vs, lambda v: v[i])) / len(vs)) AS mean FROM t), "
    "tn AS (SELECT question_id, mean, sqrt(list_sum(list_transform(mean, lambda x: x * x))) AS nrm FROM tm), "
    "tv AS (SELECT question_id, CASE WHEN nrm > 0 THEN list_transform(mean, lambda x: x / nrm) ELSE mean END AS e FROM tn), "
    "p AS (SELECT question_id, claim_id, list_inner_product(e, embedding) AS similarity FROM tv JOIN vor "
    "ON len(e) = len(embedding)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(similarity, 6) DESC, claim_id) AS rk FROM p) "
    "SELECT question_id, CAST(rk AS INTEGER) AS rank, claim_id, similarity FROM r WHERE rk <= 10"
)


def question_vectors(tokens: DataFrame) -> DataFrame:
    """One unit vector per question: the mean of the encoder's output at its attended positions.

    Outputs that are missing, empty or not finite don't count. A question without any that
    counts, or with outputs of different lengths, has no row.
    """
    finite = F.forall("state", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    states = (tokens.where(F.col("attended") & (F.size("state") > 0) & finite).groupBy("question_id")
              .agg(F.array_sort(F.collect_list(F.struct("position", F.col("state").cast("array<double>").alias("state")))).alias("t")))
    alike = F.forall("t.state", lambda v: F.size(v) == F.size(F.get("t.state", F.lit(0))))
    mean = mean_pool(F.col("t.state"), F.transform("t", lambda _: F.lit(1)))
    return states.where(alike).select("question_id", l2_normalize(mean).alias("embedding"))


def search_claims_by_question(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` claims whose stored vectors are most similar to each question's.

    Questions with the same vector, such as one asked again and again, are searched once.
    """
    questions = materialize(question_vectors(read_table(spark, data_dir, "question_tokens")))
    distinct = questions.groupBy("embedding").agg(F.min("question_id").cast("string").alias("claim_id"))
    found = pruned_knn_join(distinct, vectors_of_record(spark, data_dir), k=k, exclude_self=False)
    asked = questions.join(distinct, "embedding").select("question_id", F.col("claim_id").alias("searched"))
    return asked.join(found.withColumnRenamed("claim_id", "searched"), "searched").select(
        "question_id", "rank", F.col("neighbor_id").alias("claim_id"), F.col("score").alias("similarity"))
