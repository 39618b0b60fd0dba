"""Read-only questions over the cleaned claims table.

These are the filters, orderings and totals the claims assistant runs on
``claims_cleaned``. Each is a narrow plan over the cleaned rows (repeats kept,
as stored); the only shuffle-free top-k uses Spark's ordered take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregates import cents_total
from . import sqltext as q
from .cleaning import clean_claims

LISTING = ("claim_id", "status", "diagnosis", "claim_amount", "service_date")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, _UPPER, _LOWER)


def ascii_ilike(c, pattern: str) -> Column:
    """SQL LIKE that ignores the case of ASCII letters only."""
    return ascii_lower(c).like(pattern.translate(str.maketrans(_UPPER, _LOWER)))


def previous_quarter(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter before the one holding ``as_of``."""
    q_start = dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    prev_month = q_start.month - 3
    prev_year = q_start.year
    if prev_month < 1:
        prev_month += 12
        prev_year -= 1
    return dt.date(prev_year, prev_month, 1), q_start - dt.timedelta(days=1)


def filter_compare(df: DataFrame, column: str, op: str, value) -> DataFrame:
    ops = {"=": lambda c: c == value, "!=": lambda c: c != value, "<": lambda c: c < value,
           "<=": lambda c: c <= value, ">": lambda c: c > value, ">=": lambda c: c >= value}
    return df.filter(ops[op](F.col(column)))


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    return df.filter(F.col(column).between(F.lit(lo), F.lit(hi)))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered (per-partition top-n, then a
    merge of n rows per partition), so no full sort of the table happens; the
    rank is numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------- jobs

CLAIMS_UNDER_AMOUNT_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, status, diagnosis, claim_amount, service_date FROM clean "
    "WHERE claim_amount < 2000")


def claims_under_amount(spark: SparkSession, data_dir: str, limit: float = 2000.0) -> DataFrame:
    """Cleaned claims billed under ``limit``; missing amounts never qualify."""
    return filter_compare(clean_claims(spark, data_dir), "claim_amount", "<", limit).select(*LISTING)


CLAIMS_AMOUNT_BETWEEN_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, status, diagnosis, claim_amount, service_date FROM clean "
    "WHERE claim_amount BETWEEN 1000 AND 2000 AND service_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'")


def claims_amount_between(spark: SparkSession, data_dir: str, amount=(1000.0, 2000.0),
                          dates=(dt.date(2024, 1, 1), dt.date(2024, 12, 31))) -> DataFrame:
    """Cleaned claims with amount and service date both inside inclusive ranges."""
    df = filter_between(clean_claims(spark, data_dir), "claim_amount", *amount)
    return filter_between(df, "service_date", *dates).select(*LISTING)


CLAIMS_STATUS_IN_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, status, diagnosis, claim_amount, service_date, denial_reason "
    "FROM clean WHERE status IN ('Denied', 'Appealed') AND NOT (denial_reason = 'Duplicate claim')")


def claims_status_in(spark: SparkSession, data_dir: str, statuses=("Denied", "Appealed"),
                     excluded_reason: str = "Duplicate claim") -> DataFrame:
    """Claims in a set of statuses except one reason, under three-valued logic:
    an unknown reason makes the exclusion unknown, so the row is dropped."""
    cond = F.col("status").isin(list(statuses)) & ~(F.col("denial_reason") == F.lit(excluded_reason))
    return clean_claims(spark, data_dir).filter(cond).select(*LISTING, "denial_reason")


CLAIMS_DIAGNOSIS_LIKE_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, status, diagnosis, claim_amount, service_date FROM clean "
    f"WHERE translate(diagnosis, '{_UPPER}', '{_LOWER}') LIKE '%diab%'")


def claims_diagnosis_like(spark: SparkSession, data_dir: str, pattern: str = "%diab%") -> DataFrame:
    """Claims whose diagnosis matches a wildcard pattern, ASCII case ignored."""
    return clean_claims(spark, data_dir).filter(ascii_ilike("diagnosis", pattern)).select(*LISTING)


CLAIMS_MISSING_DECISION_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, status, diagnosis, claim_amount, service_date, decision_date "
    "FROM clean WHERE decision_date IS NULL")


def claims_missing_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose decision date is missing or unparseable."""
    return (clean_claims(spark, data_dir).filter(F.col("decision_date").isNull())
            .select(*LISTING, "decision_date"))


DENIED_DIABETES_LAST_QUARTER_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, status, diagnosis, claim_amount, service_date FROM clean "
    f"WHERE status = 'Denied' AND translate(diagnosis, '{_UPPER}', '{_LOWER}') LIKE '%diabetes%' "
    "AND service_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'")


def denied_diabetes_last_quarter(spark: SparkSession, data_dir: str,
                                 as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Denied diabetes claims served in the calendar quarter before ``as_of``."""
    start, end = previous_quarter(as_of)
    cond = ((F.col("status") == "Denied") & ascii_lower("diagnosis").contains("diabetes")
            & F.col("service_date").between(F.lit(start), F.lit(end)))
    return clean_claims(spark, data_dir).filter(cond).select(*LISTING)


LARGEST_CLAIMS_SQL = (
    f"WITH {q.clean_ctes()} SELECT CAST(row_number() OVER (ORDER BY claim_amount DESC NULLS LAST, claim_id, "
    "received_at) AS INTEGER) AS rank, claim_id, status, diagnosis, claim_amount, service_date FROM clean "
    "ORDER BY claim_amount DESC NULLS LAST, claim_id, received_at LIMIT 10")


def largest_claims(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest cleaned claims by billed amount, ranked."""
    order = [F.col("claim_amount").desc_nulls_last(), F.col("claim_id").asc(), F.col("received_at").asc()]
    ranked = top_n(clean_claims(spark, data_dir), order, n)
    return ranked.select(F.col("rank").cast("int"), *LISTING)


CLAIMS_TOTALS_SQL = (
    f"WITH {q.clean_ctes()} SELECT count(*)::BIGINT AS rows, count(claim_amount)::BIGINT AS priced, "
    "CAST(sum(CAST(round(claim_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total, "
    "avg(claim_amount) AS mean, min(claim_amount) AS min_amount, max(claim_amount) AS max_amount FROM clean")


def claims_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, priced count, cent-exact total, mean, min and max of amounts."""
    return clean_claims(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("claim_amount").alias("priced"),
        cents_total("claim_amount").alias("total"),
        F.avg("claim_amount").alias("mean"),
        F.min("claim_amount").alias("min_amount"),
        F.max("claim_amount").alias("max_amount"),
    )
