"""Reports over current claims, dangling-id checks, and table publishing.

Reports that join claims to a dimension first aggregate the claims down to
one row per join key (provider or patient), so a provider or patient holding
a large share of all claims is reduced map-side and the join itself only sees
one row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import amount_text, date_text, labelled_sentence, render_value, standardize_label
from ..operators.aggregates import approx_quantiles, cents_total, fill_median
from ..presets import CLAIM_COLUMNS, FEATURE_TEXT_FIELDS, GENDER_VOCAB, SPECIALTY_VOCAB
from ..schemas import RAW_CLAIM_SCHEMA
from ..session import job_dir, shared_dir
from ..sources.tables import csv_scan, csv_sink, enrich_table, publish_table, read_table
from ..operators.quality import normalize_nulls
from . import sqltext as q
from .cleaning import clean_claims, current_clean_claims, valid_claims

_CUR = q.current_clean_ctes()


def _specialties(spark, data_dir):
    providers = read_table(spark, data_dir, "providers", ["provider_id", "specialty"])
    return providers.select("provider_id", standardize_label("specialty", SPECIALTY_VOCAB).alias("specialty"))


def _genders(spark, data_dir):
    patients = read_table(spark, data_dir, "patients", ["patient_id", "gender"])
    return patients.select("patient_id", standardize_label("gender", GENDER_VOCAB).alias("gender"))


ORPHAN_CLAIM_REFERENCES_SQL = (
    f"WITH {q.validated_ctes()} SELECT claim_id, patient_id, provider_id, "
    "patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS missing_patient, "
    "provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL) AS missing_provider "
    "FROM tagged WHERE review_reason IS NULL AND (patient_id NOT IN (SELECT patient_id FROM patients "
    "WHERE patient_id IS NOT NULL) OR provider_id NOT IN (SELECT provider_id FROM providers "
    "WHERE provider_id IS NOT NULL))")


def orphan_claim_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows naming a patient or provider that does not exist.

    The distinct referenced ids are checked against the dimensions first (an
    aggregation, so hot ids collapse), and only the small set of dangling ids
    is joined back to the claim rows.
    """
    claims = valid_claims(spark, data_dir).select("claim_id", "patient_id", "provider_id")
    patients = read_table(spark, data_dir, "patients", ["patient_id"])
    providers = read_table(spark, data_dir, "providers", ["provider_id"])
    lost_patients = (claims.select("patient_id").distinct()
                     .join(patients, "patient_id", "left_anti").withColumn("missing_patient", F.lit(True)))
    lost_providers = (claims.select("provider_id").distinct()
                      .join(providers, "provider_id", "left_anti").withColumn("missing_provider", F.lit(True)))
    flagged = (claims.join(lost_patients, "patient_id", "left").join(lost_providers, "provider_id", "left")
               .select("claim_id", "patient_id", "provider_id",
                       F.coalesce("missing_patient", F.lit(False)).alias("missing_patient"),
                       F.coalesce("missing_provider", F.lit(False)).alias("missing_provider")))
    return flagged.filter(F.col("missing_patient") | F.col("missing_provider"))


DENIAL_RATE_BY_SPECIALTY_SQL = (
    f"WITH {_CUR}, sp AS (SELECT provider_id, {q.vocab_map('specialty', SPECIALTY_VOCAB)} AS specialty "
    "FROM providers) SELECT sp.specialty, count(*)::BIGINT AS claims, "
    "count(*) FILTER (WHERE cur.status = 'Denied')::BIGINT AS denied, "
    "count(*) FILTER (WHERE cur.status = 'Denied') / count(*) AS denial_rate "
    "FROM cur LEFT JOIN sp ON cur.provider_id = sp.provider_id GROUP BY sp.specialty")


def denial_rate_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current claims denied per provider specialty (unknown: NULL)."""
    per_provider = (current_clean_claims(spark, data_dir).groupBy("provider_id")
                    .agg(F.count(F.lit(1)).alias("claims"),
                         F.count(F.when(F.col("status") == "Denied", 1)).alias("denied")))
    joined = per_provider.join(_specialties(spark, data_dir), "provider_id", "left")
    return (joined.groupBy("specialty")
            .agg(F.sum("claims").cast("long").alias("claims"), F.sum("denied").cast("long").alias("denied"))
            .withColumn("denial_rate", (F.col("denied") / F.col("claims")).cast("double")))


CLAIMS_PER_PROVIDER_SQL = (
    f"WITH {_CUR}, agg AS (SELECT provider_id, count(*) AS claims, "
    "CAST(sum(CAST(round(claim_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount "
    "FROM cur GROUP BY provider_id) SELECT p.provider_id, coalesce(agg.claims, 0)::BIGINT AS claims, "
    "agg.total_amount FROM providers p LEFT JOIN agg ON p.provider_id = agg.provider_id")


def claims_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider with its current claim count and cent-exact total."""
    per_provider = (current_clean_claims(spark, data_dir).groupBy("provider_id")
                    .agg(F.count(F.lit(1)).alias("claims"), cents_total("claim_amount").alias("total_amount")))
    providers = read_table(spark, data_dir, "providers", ["provider_id"])
    return (providers.join(per_provider, "provider_id", "left")
            .select("provider_id", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"), "total_amount"))


DECISION_TIME_BY_STATUS_SQL = (
    f"WITH {_CUR} SELECT status, count(*)::BIGINT AS claims, avg(decision_date - submission_date) AS mean_days, "
    "CAST(max(decision_date - submission_date) AS INTEGER) AS max_days FROM cur "
    "WHERE submission_date IS NOT NULL AND decision_date IS NOT NULL GROUP BY status")


def decision_time_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from submission to decision per status, over claims with both dates."""
    days = F.datediff("decision_date", "submission_date")
    return (current_clean_claims(spark, data_dir)
            .filter(F.col("submission_date").isNotNull() & F.col("decision_date").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("claims"), F.avg(days).alias("mean_days"),
                 F.max(days).cast("int").alias("max_days")))


MONTHLY_CLAIM_VOLUME_SQL = (
    f"WITH {_CUR} SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, count(*)::BIGINT AS claims, "
    "CAST(sum(CAST(round(claim_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount "
    "FROM cur GROUP BY 1")


def monthly_claim_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims and billed totals per service month."""
    return (current_clean_claims(spark, data_dir)
            .groupBy(F.trunc("service_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims"), cents_total("claim_amount").alias("total_amount")))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current claim amounts."""
    return approx_quantiles(current_clean_claims(spark, data_dir), "claim_amount", (0.5, 0.9, 0.99))


def approx_distinct_patients_by_provider(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per provider (HyperLogLog++, mergeable)."""
    return (current_clean_claims(spark, data_dir).filter(F.col("provider_id").isNotNull())
            .groupBy("provider_id")
            .agg(F.approx_count_distinct("patient_id", rsd).cast("long").alias("patients")))


CLAIMS_BY_PATIENT_GENDER_SQL = (
    f"WITH {_CUR}, g AS (SELECT patient_id, {q.vocab_map('gender', GENDER_VOCAB)} AS gender FROM patients) "
    "SELECT g.gender, count(*)::BIGINT AS claims, "
    "CAST(sum(CAST(round(claim_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount "
    "FROM cur LEFT JOIN g ON cur.patient_id = g.patient_id GROUP BY g.gender")


def claims_by_patient_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims and billed totals per patient gender (unknown: NULL)."""
    per_patient = (current_clean_claims(spark, data_dir).groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("claims"),
                        cents_total("claim_amount").alias("total")))
    joined = per_patient.join(_genders(spark, data_dir), "patient_id", "left")
    return (joined.groupBy("gender")
            .agg(F.sum("claims").cast("long").alias("claims"),
                 F.sum("total").cast("decimal(18,2)").alias("total_amount")))


FILL_AMOUNT_MEDIAN_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, coalesce(claim_amount, (SELECT median(claim_amount) FROM clean)) "
    "AS amount FROM clean")


def fill_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cleaned amounts replaced by the exact median of the present ones."""
    clean = clean_claims(spark, data_dir).select("claim_id", "claim_amount")
    return fill_median(clean, "claim_amount", "amount").select("claim_id", "amount")


CLASSIFIER_FEATURE_TEXT_SQL = (
    f"WITH {q.validated_ctes()} SELECT claim_id, 'Diagnosis: ' || coalesce(diagnosis, 'nan') || "
    "'. Amount: ' || coalesce(claim_amount, 'nan') || '. Notes: ' || coalesce(notes, 'nan') || '.' AS text "
    "FROM tagged WHERE review_reason IS NULL")


def classifier_feature_text(spark: SparkSession, data_dir: str, fields=FEATURE_TEXT_FIELDS) -> DataFrame:
    """The labelled sentence each valid claim is encoded from for the status model.

    Status and denial reason are left out by default: they would leak the
    label being predicted (pass the long field list to include them).
    """
    return valid_claims(spark, data_dir).select("claim_id", labelled_sentence(fields).alias("text"))


def search_text():
    """The retrieval passage of a cleaned claim."""
    v = render_value
    return F.concat(
        F.lit("Claim ID: "), v("claim_id"), F.lit(". Patient: "), v("patient_id"),
        F.lit(" treated by provider "), v("provider_id"), F.lit(". Diagnosis: "), v("diagnosis"),
        F.lit(". Status: "), v("status"), F.lit(" with denial reason: "), v("denial_reason"),
        F.lit(". Amount: "), amount_text("claim_amount"), F.lit(" billed. Service date: "),
        date_text("service_date"), F.lit("."))


def publish_claims_table(spark: SparkSession, data_dir: str, name: str = "claims_cleaned",
                         root: str | None = None) -> DataFrame:
    """Store the standardised claims as table ``name`` and read it back."""
    clean = clean_claims(spark, data_dir)
    root = root or os.path.join(shared_dir(spark), "tables")
    expected = clean.count()
    return publish_table(clean, name, root, expect_rows=expected)


PREPARE_SEARCH_TEXT_SQL = (
    f"WITH {q.clean_ctes()} SELECT claim_id, 'Claim ID: ' || coalesce(claim_id, 'nan') || '. Patient: ' || "
    "coalesce(patient_id, 'nan') || ' treated by provider ' || coalesce(provider_id, 'nan') || "
    "'. Diagnosis: ' || coalesce(diagnosis, 'nan') || '. Status: ' || coalesce(status, 'nan') || "
    "' with denial reason: ' || coalesce(denial_reason, 'nan') || '. Amount: ' || "
    "coalesce(printf('%.2f', claim_amount), 'nan') || ' billed. Service date: ' || "
    "coalesce(strftime(service_date, '%Y-%m-%d'), 'nan') || '.' AS search_text FROM clean")


def prepare_search_text(spark: SparkSession, data_dir: str, name: str = "claims_cleaned") -> DataFrame:
    """Publish the cleaned claims of ``data_dir``, then add the retrieval
    passage to the stored table (written to a new version, then repointed)."""
    root = os.path.join(shared_dir(spark), "tables")
    publish_claims_table(spark, data_dir, name, root)
    enriched = enrich_table(name, spark, root, {"search_text": search_text()})
    return enriched.select("claim_id", "search_text")


def claims_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export landed claim fields to headered CSV, read them back with the
    all-string schema and normalise placeholders."""
    raw = read_table(spark, data_dir, "claims_raw", list(CLAIM_COLUMNS))
    folder = job_dir(spark, "claims-csv", data_dir)
    csv_sink(raw, folder)
    return normalize_nulls(csv_scan(spark, folder, RAW_CLAIM_SCHEMA))


CLAIMS_CSV_ROUND_TRIP_SQL = (
    f"WITH {q.normalized_claims_cte()} SELECT "
    + ", ".join(f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in CLAIM_COLUMNS)
    + " FROM norm")


LATE_ARRIVALS_BY_MONTH_SQL = (
    f"WITH {_CUR}, d AS (SELECT submission_date, DATE '1970-01-01' + "
    "CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS received_day FROM cur) "
    "SELECT CAST(date_trunc('month', received_day) AS DATE) AS month, count(*)::BIGINT AS claims, "
    "count(*) FILTER (WHERE received_day - submission_date >= 30)::BIGINT AS late_claims, "
    "count(*) FILTER (WHERE received_day - submission_date >= 30) / count(*) AS late_share FROM d GROUP BY 1")


def late_arrivals_by_month(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per month of arrival (UTC): current claims and those landing ``days`` or
    more after submission, for following up on late resubmissions."""
    received_day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    late = F.datediff(received_day, F.col("submission_date")) >= days
    return (current_clean_claims(spark, data_dir)
            .groupBy(F.trunc(received_day, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims"), F.count(F.when(late, 1)).alias("late_claims"))
            .withColumn("late_share", (F.col("late_claims") / F.col("claims")).cast("double")))


TOP_PATIENTS_BY_CLAIMS_SQL = (
    f"WITH {_CUR}, agg AS (SELECT patient_id, count(*) AS claims, "
    "CAST(sum(CAST(round(claim_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount FROM cur "
    "GROUP BY patient_id) SELECT CAST(row_number() OVER (ORDER BY claims DESC, patient_id) AS INTEGER) AS rank, "
    "patient_id, claims::BIGINT AS claims, total_amount FROM agg ORDER BY claims DESC, patient_id LIMIT 10")


def top_patients_by_claims(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` patients with the most current claims, with their billed totals,
    to watch the patients that skew every per-patient job."""
    from .queries import top_n

    per_patient = (current_clean_claims(spark, data_dir).groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("claims"), cents_total("claim_amount").alias("total_amount")))
    ranked = top_n(per_patient, [F.col("claims").desc(), F.col("patient_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "patient_id", "claims", "total_amount")
