"""Claims and patients that stand out against their own group, as correlated subqueries.

The condition refers to the row it is asked for. Spark turns each subquery into
one aggregation and a join, so no row starts a query of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import sqltext as q
from .cleaning import current_clean_claims

_CUR = q.current_clean_ctes()
_CENTS = "CAST(round(claim_amount, 2) AS DECIMAL(18,2))"

CLAIMS_ABOVE_PROVIDER_MEAN_SQL = (
    f"WITH {_CUR}, c AS (SELECT claim_id, provider_id, {_CENTS} AS cents FROM cur), "
    "m AS (SELECT provider_id, sum(cents) AS total, count(cents) AS n FROM c GROUP BY provider_id) "
    "SELECT c.claim_id, c.provider_id, c.cents::DOUBLE AS claim_amount, m.total::DOUBLE / m.n AS provider_mean "
    "FROM c JOIN m ON c.provider_id = m.provider_id WHERE c.cents * m.n > m.total")


def claims_above_provider_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims billed above the mean of their own provider's claims.

    Amounts are compared in cents against the provider's total and count, so that equal amounts never exceed their mean.
    """
    cents = F.round("claim_amount", 2).try_cast("decimal(18,2)")
    claims = current_clean_claims(spark, data_dir).select("claim_id", "provider_id", cents.alias("cents"))
    own = (claims.select(F.col("provider_id").alias("of"), F.col("cents").alias("other"))
           .where(F.col("of") == F.col("claim.provider_id").outer())
           .select(F.struct(F.sum("other").alias("total"), F.count("other").alias("n"))))
    means = claims.alias("claim").where("cents IS NOT NULL").withColumn("own", own.scalar())
    return (means.where(F.col("cents") * F.col("own.n") > F.col("own.total"))
            .select("claim_id", "provider_id", F.col("cents").cast("double").alias("claim_amount"),
                    (F.col("own.total").cast("double") / F.col("own.n")).alias("provider_mean")))


PATIENTS_DENIED_NEVER_APPROVED_SQL = (
    f"WITH {_CUR} SELECT p.patient_id, p.name, (SELECT count(*) FROM cur WHERE cur.patient_id = p.patient_id "
    "AND status = 'Denied')::BIGINT AS denied_claims FROM patients p "
    "WHERE EXISTS (SELECT 1 FROM cur WHERE cur.patient_id = p.patient_id AND status = 'Denied') "
    "AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.patient_id = p.patient_id AND status = 'Approved')")


def patients_denied_never_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with denied claims and no approved one, with the number of those denied."""
    claims = current_clean_claims(spark, data_dir).select(F.col("patient_id").alias("of"), "status")
    own = lambda status: claims.where((F.col("of") == F.col("patient.patient_id").outer()) & (F.col("status") == status))
    patients = read_table(spark, data_dir, "patients", ["patient_id", "name"]).alias("patient")
    return (patients.where(own("Denied").exists() & ~own("Approved").exists())
            .select("patient_id", "name", own("Denied").select(F.count("*")).scalar().alias("denied_claims")))
