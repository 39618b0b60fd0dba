"""Cleaning jobs over landed claim records.

Each job takes a Spark session and the folder holding the tables and returns
a lazy DataFrame. They all start from the same three narrow steps (null
placeholders to NULL, review rule tagging, typing and standardisation), which
Spark fuses into one scan-and-project stage; nothing here shuffles except the
jobs that deduplicate or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import parse_amount, parse_date, standardize_label, unicode_trim
from ..operators import quality
from ..operators.standardize import latest_per_key, standardize_claims
from ..presets import (
    CLAIM_COLUMNS,
    DENIAL_REASON_VOCAB,
    DIAGNOSIS_VOCAB,
    GENDER_VOCAB,
    SPECIALTY_VOCAB,
    STATUS_VOCAB,
)
from ..session import job_dir, job_tag, tables_dir
from ..sources.tables import landed_claims, publish_table, read_claims_raw, read_table, table_path
from ..sources.upserts import UpsertedTable
from . import sqltext as q

# ---------------------------------------------------------------- building blocks


def normalized_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_nulls(read_claims_raw(spark, data_dir))


def validated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tag_review_reason(normalized_claims(spark, data_dir))


def valid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed rows (repeats kept) with landing metadata, not yet typed."""
    valid, _ = quality.split_review_queue(validated_claims(spark, data_dir))
    return valid


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, standardised valid claims, repeats kept (the claims_cleaned rows)."""
    return standardize_claims(valid_claims(spark, data_dir))


def merge_clean(stored: DataFrame | None, valid: DataFrame) -> DataFrame:
    """The latest valid version of every claim, standardised, with the record it came from as ``landed``."""
    landed = [c for c in valid.columns if c not in ("claim_id", "received_at")]
    if stored is not None:
        valid = valid.unionByName(stored.select("claim_id", "received_at", "landed.*"))
    latest = latest_per_key(valid)
    return standardize_claims(latest.withColumn("landed", F.struct(*landed)), "landed")


def current_claims_table(spark: SparkSession, data_dir: str) -> UpsertedTable:
    """The stored current claims of ``data_dir``, brought up to date with the records landed since."""
    table = UpsertedTable(spark, job_dir(spark, "current-clean-claims", data_dir), "claim_id")

    def valid(landed: DataFrame) -> DataFrame:
        return quality.split_review_queue(quality.tag_review_reason(quality.normalize_nulls(landed_claims(landed))))[0]

    table.refresh(table_path(data_dir, "claims_raw"), valid, merge_clean)
    return table


def current_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised claims, one per claim_id (its latest valid version), read from the stored table."""
    return current_claims_table(spark, data_dir).read().drop("landed")


def current_valid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed record behind each current claim: the latest received, then the greatest file."""
    stored = current_claims_table(spark, data_dir).read().select("claim_id", "received_at", "landed.*")
    return stored.select(*CLAIM_COLUMNS, "received_at", "source_file")


# ---------------------------------------------------------------- jobs

NORMALIZE_NULL_TOKENS_SQL = f"WITH {q.normalized_claims_cte()} SELECT * FROM norm"


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder spellings of missing values in the claim fields become NULL."""
    return normalized_claims(spark, data_dir)


VALIDATE_CLAIMS_SQL = f"WITH {q.validated_ctes()} SELECT * FROM tagged"


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with its first failing review rule (NULL when valid).

    Valid rows are stored as table ``claims_valid`` and the others as
    ``claims_review_queue``; the result is read back from both.
    """
    tagged = validated_claims(spark, data_dir)
    valid, review = (publish_table(part, name, tables_dir(spark)) for part, name in
                     zip(quality.split_review_queue(tagged), ("claims_valid", "claims_review_queue")))
    stored, landed = valid.count() + review.count(), read_claims_raw(spark, data_dir).count()
    if stored != landed:
        raise RuntimeError(f"stored {stored} valid and review rows of {landed} landed ones")
    return valid.withColumn("review_reason", F.lit(None).cast("string")).unionByName(review)


CLAIMS_REVIEW_QUEUE_SQL = f"WITH {q.validated_ctes()} SELECT * FROM tagged WHERE review_reason IS NOT NULL"


def claims_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a required-field rule, with the reason, stored as table ``claims_review_queue``."""
    _, review = quality.split_review_queue(validated_claims(spark, data_dir))
    return publish_table(review, "claims_review_queue", tables_dir(spark))


DENIED_WITHOUT_REASON_SQL = (
    f"WITH {q.normalized_claims_cte()} SELECT claim_id, "
    "coalesce(status = 'Denied' AND denial_reason IS NULL, false) AS flag FROM norm"
)


def denied_without_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed row: is it exactly 'Denied' with no denial reason."""
    return quality.denied_without_reason(normalized_claims(spark, data_dir))


DUPLICATE_CLAIM_IDS_SQL = (
    f"WITH {q.normalized_claims_cte()}, v AS (SELECT claim_id, count(*) AS n FROM norm "
    f"WHERE claim_id IS NOT NULL GROUP BY {', '.join(CLAIM_COLUMNS)}) "
    "SELECT claim_id, sum(n)::BIGINT AS records, count(*)::BIGINT AS versions FROM v "
    "GROUP BY claim_id HAVING sum(n) > 1"
)


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids landed more than once, with record and distinct-version counts."""
    return quality.duplicate_keys(normalized_claims(spark, data_dir))


REVIEW_REASON_COUNTS_SQL = (
    f"WITH {q.validated_ctes()} SELECT CAST(CASE review_reason "
    + " ".join(f"WHEN {q.lit(label)} THEN {i}" for i, label in enumerate(
        [label for _, label in q.REQUIRED_FIELD_RULES] + [q.DENIED_WITHOUT_REASON_LABEL], 1))
    + " END AS INTEGER) AS rule, review_reason, count(*)::BIGINT AS rows FROM tagged "
    "WHERE review_reason IS NOT NULL GROUP BY review_reason"
)


def review_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the review queue per reason, numbered in rule order."""
    return quality.review_reason_counts(validated_claims(spark, data_dir))


def _valid_column(spark, data_dir, column, vocab):
    return valid_claims(spark, data_dir).select("claim_id", standardize_label(column, vocab).alias(column))


def _valid_column_sql(column, vocab):
    return (f"WITH {q.validated_ctes()} SELECT claim_id, {q.vocab_map(column, vocab)} AS {column} "
            "FROM tagged WHERE review_reason IS NULL")


STANDARDIZE_STATUS_SQL = _valid_column_sql("status", STATUS_VOCAB)
STANDARDIZE_DIAGNOSIS_SQL = _valid_column_sql("diagnosis", DIAGNOSIS_VOCAB)
STANDARDIZE_DENIAL_REASON_SQL = _valid_column_sql("denial_reason", DENIAL_REASON_VOCAB)


def standardize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical status label of every valid row."""
    return _valid_column(spark, data_dir, "status", STATUS_VOCAB)


def standardize_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical condition label of every valid row (shipped vocabulary)."""
    return _valid_column(spark, data_dir, "diagnosis", DIAGNOSIS_VOCAB)


def standardize_denial_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical denial reason of every valid row."""
    return _valid_column(spark, data_dir, "denial_reason", DENIAL_REASON_VOCAB)


STANDARDIZE_GENDER_SQL = f"SELECT patient_id, {q.vocab_map('gender', GENDER_VOCAB)} AS gender FROM patients"
STANDARDIZE_SPECIALTY_SQL = (
    f"SELECT provider_id, {q.vocab_map('specialty', SPECIALTY_VOCAB)} AS specialty FROM providers")


def standardize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical gender of every patient."""
    patients = read_table(spark, data_dir, "patients", ["patient_id", "gender"])
    return patients.select("patient_id", standardize_label("gender", GENDER_VOCAB).alias("gender"))


def standardize_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical specialty of every provider; Family Physician becomes Family Medicine."""
    providers = read_table(spark, data_dir, "providers", ["provider_id", "specialty"])
    return providers.select("provider_id", standardize_label("specialty", SPECIALTY_VOCAB).alias("specialty"))


PARSE_CLAIM_AMOUNT_SQL = (
    f"WITH {q.normalized_claims_cte()} SELECT claim_id, {q.amount('claim_amount')} AS amount FROM norm")


def parse_claim_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amount text of every landed row as a number (NULL when unparseable)."""
    return normalized_claims(spark, data_dir).select("claim_id", parse_amount("claim_amount").alias("amount"))


PARSE_CLAIM_DATES_SQL = (
    f"WITH {q.normalized_claims_cte()} SELECT claim_id, {q.date('service_date')} AS service_date, "
    f"{q.date('submission_date')} AS submission_date, {q.date('decision_date')} AS decision_date FROM norm")


def parse_claim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three claim dates of every landed row, parsed from mixed layouts."""
    cols = ("service_date", "submission_date", "decision_date")
    return normalized_claims(spark, data_dir).select("claim_id", *[parse_date(c).alias(c) for c in cols])


TRIM_TEXT_FIELDS_SQL = (
    f"WITH {q.normalized_claims_cte()} SELECT claim_id, "
    + ", ".join(f"{q.trim(c)} AS {c}" for c in ("diagnosis", "status", "denial_reason", "notes"))
    + " FROM norm")


def trim_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text fields of every landed row with outer whitespace removed."""
    cols = ("diagnosis", "status", "denial_reason", "notes")
    return normalized_claims(spark, data_dir).select("claim_id", *[unicode_trim(c).alias(c) for c in cols])


STANDARDIZE_VALID_CLAIMS_SQL = f"WITH {q.clean_ctes()} SELECT * FROM clean"


def standardize_valid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and standardised valid claims, repeats kept; nothing imputed."""
    return clean_claims(spark, data_dir)


STATUS_DISTRIBUTION_SQL = (
    f"WITH {q.clean_ctes()} SELECT status, count(*)::BIGINT AS rows, "
    "count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY status")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per standardised status (NULL its own row) and their share.

    The grand total comes from a window over the already-aggregated rows (one
    row per status), so it never gathers claim rows in one task.
    """
    counts = clean_claims(spark, data_dir).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("status", "rows", (F.col("rows") / total).cast("double").alias("share"))


MERGE_CLAIM_RESUBMISSIONS_SQL = (
    f"WITH {q.normalized_claims_cte()}, n2 AS (SELECT * REPLACE ({q.trim('claim_id')} AS claim_id) FROM norm "
    "WHERE claim_id IS NOT NULL) SELECT * FROM n2 QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY "
    "received_at DESC, source_file DESC, " + ", ".join(f"{c} DESC NULLS LAST" for c in CLAIM_COLUMNS) + ") = 1"
)


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one arrival batch into the current-claims table by claim_id.

    The newest received version wins (then the greatest file, then the greatest
    row), so replaying a batch changes nothing and an older version arriving
    late never replaces a newer one.
    """
    batch = quality.normalize_nulls(batch).withColumn("claim_id", unicode_trim("claim_id"))
    batch = batch.filter(F.col("claim_id").isNotNull())
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key(merged)


def merge_claim_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed records into the stored current claims of ``data_dir``.

    The first run makes the table; later ones add what has landed since.
    """
    name = f"current_claims_{job_tag(data_dir)}"
    current = spark.table(name) if spark.catalog.tableExists(name) else None
    return publish_table(merge_batch(current, read_claims_raw(spark, data_dir)), name, tables_dir(spark))


REVIEW_QUEUE_BY_SOURCE_FILE_SQL = (
    f"WITH {q.validated_ctes()} SELECT source_file, count(*)::BIGINT AS records, "
    "count(review_reason)::BIGINT AS review_rows, count(review_reason) / count(*) AS review_share "
    "FROM tagged GROUP BY source_file")


def review_queue_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records and review-queue rows per landing file, to find
    submitters whose files are often incomplete."""
    return (validated_claims(spark, data_dir).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("records"), F.count("review_reason").alias("review_rows"))
            .withColumn("review_share", (F.col("review_rows") / F.col("records")).cast("double")))
