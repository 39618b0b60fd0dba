"""Upkeep of the vocabularies that standardise claims, patients and providers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import fold
from ..operators.spelling import propose_labels
from ..presets import DENIAL_REASON_VOCAB, DIAGNOSIS_VOCAB, GENDER_VOCAB, SPECIALTY_VOCAB, STATUS_VOCAB
from ..sources.tables import read_table
from . import sqltext as q
from .cleaning import valid_claims

VOCABULARIES = {"status": STATUS_VOCAB, "diagnosis": DIAGNOSIS_VOCAB, "denial_reason": DENIAL_REASON_VOCAB,
                "gender": GENDER_VOCAB, "specialty": SPECIALTY_VOCAB}


def _with_labels(vocabulary: dict[str, str]) -> dict[str, str]:
    """A vocabulary that also knows its labels in lower case."""
    return {label.lower(): label for label in vocabulary.values()} | vocabulary


_SOURCES = {"gender": "patients", "specialty": "providers"}
_FOLDED = " UNION ALL ".join(
    f"SELECT {q.lit(field)} AS field, {q.fold(field)} AS value FROM {_SOURCES.get(field, 'tagged')} "
    + ("" if field in _SOURCES else "WHERE review_reason IS NULL") for field in VOCABULARIES)
_KNOWN = ", ".join(f"({q.lit(field)}, {q.lit(spelling)}, {q.lit(label)}, {spelling in vocabulary})"
                   for field, vocabulary in VOCABULARIES.items() for spelling, label in _with_labels(vocabulary).items())

PROPOSE_SPELLINGS_SQL = (
    f"WITH {q.validated_ctes()}, folded AS ({_FOLDED}), known(field, spelling, label, mapped) AS (VALUES {_KNOWN}), "
    "unknown AS (SELECT field, value, count(*)::BIGINT AS rows FROM folded WHERE value IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM known k WHERE mapped AND k.field = folded.field AND k.spelling = value) GROUP BY field, value), "
    "best AS (SELECT u.field, value, rows, label, levenshtein(value, spelling)::INTEGER AS edits FROM unknown u "
    "JOIN known k ON k.field = u.field QUALIFY row_number() OVER (PARTITION BY u.field, value ORDER BY edits, label) = 1) "
    "SELECT field, value, rows, CASE WHEN edits <= 2 AND edits * 2 < length(value) THEN label END AS proposal, "
    "CASE WHEN edits <= 2 AND edits * 2 < length(value) THEN edits END AS edits FROM best")


def propose_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling that no vocabulary maps: how many rows have it, and the label it probably means."""
    claims = valid_claims(spark, data_dir).select("status", "diagnosis", "denial_reason")
    tables = [claims, read_table(spark, data_dir, "patients", ["gender"]), read_table(spark, data_dir, "providers", ["specialty"])]

    def unknown(table: DataFrame) -> DataFrame:
        folded = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), fold(c).alias("value")) for c in table.columns)))
        mapped = reduce(lambda a, b: a | b, ((F.col("field") == c) & F.col("value").isin(list(VOCABULARIES[c])) for c in table.columns))
        return table.select(folded.alias("cell")).select("cell.*").where(F.col("value").isNotNull() & ~mapped)

    counts = reduce(DataFrame.unionByName, map(unknown, tables)).groupBy("field", "value").agg(F.count("*").alias("rows"))
    return propose_labels(counts, {field: _with_labels(vocabulary) for field, vocabulary in VOCABULARIES.items()})
