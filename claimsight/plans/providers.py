"""What providers do over time, and how patients move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import unicode_trim
from ..operators import periods
from ..session import job_tag, tables_dir
from ..sources.tables import publish_table
from . import sqltext as q
from .cleaning import current_clean_claims


def provider_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, patients and median amount of every provider over the twelve months up to each month.

    Sketches per provider and month are stored as table ``provider_months_*``; any other period can be merged from
    them as well. The number of patients is an estimate, and the median may lie slightly off the middle.
    """
    months = periods.month_summaries(current_clean_claims(spark, data_dir), "provider_id", "service_date", "patient_id", "claim_amount")
    stored = publish_table(months, f"provider_months_{job_tag(data_dir)}", tables_dir(spark))
    return periods.rolling_summaries(stored, "provider_id", 12).select(
        "provider_id", "month", F.col("n").alias("claims"), periods.distinct_values("distincts").alias("patients"),
        periods.median("amounts").alias("median_amount"))


PROVIDER_REFERRALS_SQL = (
    f"WITH {q.current_clean_ctes()}, c AS (SELECT {q.trim('patient_id')} AS patient, {q.trim('provider_id')} AS provider, "
    "service_date AS day FROM cur WHERE service_date IS NOT NULL), v AS (SELECT * FROM c WHERE patient <> '' AND provider <> '') "
    "SELECT a.provider AS from_provider, b.provider AS to_provider, count(DISTINCT a.patient)::BIGINT AS patients, "
    "count(*)::BIGINT AS followups, avg(b.day - a.day) AS mean_days FROM v a JOIN v b ON a.patient = b.patient "
    "AND a.provider <> b.provider AND b.day - a.day BETWEEN 1 AND 30 GROUP BY ALL")


def provider_referrals(spark: SparkSession, data_dir: str, within: int = 30) -> DataFrame:
    """How many patients of one provider were treated by another up to ``within`` days later.

    Claims of one patient, provider and day are counted first. Visits then meet only those of the same patient in the
    same or the previous span of ``within`` days, so a patient with very many claims is spread over many groups.
    """
    span = lambda day: F.floor(F.unix_date(day) / within)
    visits = current_clean_claims(spark, data_dir).where("service_date IS NOT NULL").select(
        unicode_trim("patient_id").alias("patient"), unicode_trim("provider_id").alias("provider"), F.col("service_date").alias("day"))
    visits = visits.where("patient <> '' AND provider <> ''").groupBy("patient", "provider", "day").agg(F.count("*").alias("n"))
    first = visits.select("patient", span("day").alias("span"), F.struct("provider", "day", "n").alias("a"))
    later = visits.select("patient", F.explode(F.array(span("day"), span("day") - 1)).alias("span"),
                          F.struct("provider", "day", "n").alias("b"))
    days = F.date_diff("b.day", "a.day")
    pairs = first.join(later, ["patient", "span"]).where(days.between(1, within) & (F.col("a.provider") != F.col("b.provider")))
    n = F.col("a.n") * F.col("b.n")
    per_patient = pairs.groupBy("patient", F.col("a.provider").alias("from_provider"), F.col("b.provider").alias("to_provider")).agg(
        F.sum(n).alias("followups"), F.sum(n * days).alias("days"))
    return per_patient.groupBy("from_provider", "to_provider").agg(
        F.count("*").alias("patients"), F.sum("followups").alias("followups"),
        (F.sum("days") / F.sum("followups")).alias("mean_days"))
