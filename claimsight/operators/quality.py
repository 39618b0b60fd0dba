"""Validation of landed records: null placeholders, required-field rules, the
review queue and duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import null_if_token
from ..presets import (
    CLAIM_COLUMNS,
    DENIED_STATUS,
    DENIED_WITHOUT_REASON_LABEL,
    NULL_TOKENS,
    REQUIRED_FIELD_RULES,
    REVIEW_LABELS,
)


def normalize_nulls(df: DataFrame, cols=CLAIM_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """Cells equal to a placeholder token become NULL; other columns pass through."""
    cols = set(cols)
    return df.select(*[null_if_token(c, tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def required_when(status: Column, reason: Column, status_value: str = DENIED_STATUS) -> Column:
    """True when the status is exactly ``status_value`` and the reason is missing.

    A NULL status gives false, never NULL.
    """
    return status.eqNullSafe(F.lit(status_value)) & reason.isNull()


def review_reason(rules=REQUIRED_FIELD_RULES, conditional_label: str = DENIED_WITHOUT_REASON_LABEL) -> Column:
    """The label of the first rule a (null-normalised) row fails, else NULL."""
    expr = None
    for column, label in rules:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    cond = required_when(F.col("status"), F.col("denial_reason"))
    return expr.when(cond, F.lit(conditional_label))


def tag_review_reason(df: DataFrame, rules=REQUIRED_FIELD_RULES) -> DataFrame:
    return df.withColumn("review_reason", review_reason(rules))


def validate(raw: DataFrame) -> DataFrame:
    """Null-normalise the claim fields and tag every row with its review reason."""
    return tag_review_reason(normalize_nulls(raw))


def split_review_queue(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the label, review rows with it). Together they hold
    every input row exactly once."""
    valid = tagged.filter(F.col("review_reason").isNull()).drop("review_reason")
    review = tagged.filter(F.col("review_reason").isNotNull())
    return valid, review


def rule_number(labels=REVIEW_LABELS) -> Column:
    """Position (1-based) of ``review_reason`` in the rule order."""
    mapping = F.create_map(*[F.lit(x) for i, label in enumerate(labels, start=1) for x in (label, i)])
    return F.try_element_at(mapping, F.col("review_reason")).cast("int")


def review_reason_counts(tagged: DataFrame) -> DataFrame:
    return (tagged.filter(F.col("review_reason").isNotNull())
            .groupBy("review_reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(rule_number().alias("rule"), "review_reason", "rows"))


def denied_without_reason(normalized: DataFrame) -> DataFrame:
    return normalized.select("claim_id", required_when(F.col("status"), F.col("denial_reason")).alias("flag"))


def duplicate_keys(df: DataFrame, key: str = "claim_id", version_cols=CLAIM_COLUMNS) -> DataFrame:
    """Keys held by more than one row: how many rows and how many distinct versions.

    Pre-aggregates per (key, version) so a hot key collapses map-side before
    the shuffle; NULL keys are ignored and NULL fields compare equal.
    """
    group_cols = [key] + [c for c in version_cols if c != key]
    per_version = (df.filter(F.col(key).isNotNull())
                   .groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy(key)
            .agg(F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("records") > 1))
