"""Typing and standardisation of validated claims, and the current version of
each claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_amount, parse_date, standardize_label, unicode_trim
from ..presets import (
    CLAIM_COLUMNS,
    DENIAL_REASON_VOCAB,
    DIAGNOSIS_VOCAB,
    GENDER_VOCAB,
    SPECIALTY_VOCAB,
    STATUS_VOCAB,
)

DATE_COLUMNS = ("service_date", "submission_date", "decision_date")
TEXT_COLUMNS = ("diagnosis", "status", "denial_reason", "notes")


def standardize(df: DataFrame, column: str, vocab: dict) -> DataFrame:
    """Replace ``column`` by its canonical label (unmapped values stay folded)."""
    return df.withColumn(column, standardize_label(column, vocab))


def standardize_status(df: DataFrame, column: str = "status") -> DataFrame:
    return standardize(df, column, STATUS_VOCAB)


def standardize_diagnosis(df: DataFrame, column: str = "diagnosis") -> DataFrame:
    return standardize(df, column, DIAGNOSIS_VOCAB)


def standardize_denial_reason(df: DataFrame, column: str = "denial_reason") -> DataFrame:
    return standardize(df, column, DENIAL_REASON_VOCAB)


def standardize_gender(df: DataFrame, column: str = "gender") -> DataFrame:
    return standardize(df, column, GENDER_VOCAB)


def standardize_specialty(df: DataFrame, column: str = "specialty") -> DataFrame:
    return standardize(df, column, SPECIALTY_VOCAB)


def parse_amounts(df: DataFrame, column: str = "claim_amount", alias: str | None = None) -> DataFrame:
    return df.withColumn(alias or column, parse_amount(column))


def parse_dates(df: DataFrame, cols=DATE_COLUMNS) -> DataFrame:
    return df.withColumns({c: parse_date(c) for c in cols})


def trim_text(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    return df.withColumns({c: unicode_trim(c) for c in cols})


def standardize_claims(valid: DataFrame, *kept: str) -> DataFrame:
    """Typed, canonical claims from validated rows: one projection, no shuffle. ``kept`` names further columns to keep.

    Ids and ICD code are kept as landed; status, diagnosis and reason are folded
    and mapped; the amount becomes a double and the dates real dates; notes are
    trimmed only.
    """
    return valid.select(
        "claim_id", "patient_id", "provider_id",
        standardize_label("diagnosis", DIAGNOSIS_VOCAB).alias("diagnosis"),
        "icd10_code",
        parse_amount("claim_amount").alias("claim_amount"),
        *[parse_date(c).alias(c) for c in DATE_COLUMNS],
        standardize_label("status", STATUS_VOCAB).alias("status"),
        standardize_label("denial_reason", DENIAL_REASON_VOCAB).alias("denial_reason"),
        unicode_trim("notes").alias("notes"),
        "received_at", *kept,
    )


def latest_per_key(df: DataFrame, key: str = "claim_id",
                   order_cols=("received_at", "source_file") + CLAIM_COLUMNS) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (NULL lowest).

    Written as a max over a struct so Spark aggregates partially on the map
    side: a key repeated many times is reduced before the shuffle instead of
    being sorted whole in one task, as a window would.
    """
    order = [c for c in order_cols if c != key]
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    best = df.groupBy(key).agg(F.max(packed).alias("best"))
    out = [F.col(key)]
    out += [F.col(f"best.o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"best.r{i}").alias(c) for i, c in enumerate(rest)]
    return best.select(*out).select(*df.columns)
