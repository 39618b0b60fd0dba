"""Jobs that store tables, run again and in any order within one session."""

import shutil

import pytest
from pyspark.sql import functions as F
from claimsight.operators.similarity import knn_join
from claimsight.plans import cleaning

CONTRACT = ["claim_id", "patient_id", "provider_id", "diagnosis", "icd10_code", "claim_amount", "service_date",
            "submission_date", "decision_date", "status", "denial_reason", "notes", "received_at"]


def test_merge_keeps_newer_versions(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/claims_raw.parquet")
    folder = str(tmp_path / "claims_raw.parquet")
    middle = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    raw.where(F.col("received_at") >= middle).write.parquet(folder)
    cleaning.merge_claim_resubmissions(spark, str(tmp_path))
    raw.where(F.col("received_at") < middle).write.mode("append").parquet(folder)
    merged = cleaning.merge_claim_resubmissions(spark, str(tmp_path))
    whole = cleaning.merge_batch(None, raw)
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole.select(merged.columns)).count() == 0


def test_vectors_of_other_lengths_do_not_hide_neighbours(spark):
    rows = [(f"c{i}", [float(i), 1.0, 2.0]) for i in range(50)] + [("short", [1.0]), ("none", None)]
    df = spark.createDataFrame(rows, "claim_id string, embedding array<double>")
    found = knn_join(df, df, k=5, block_rows=8).groupBy("claim_id").count().collect()
    assert {r["claim_id"]: r["count"] for r in found} == {f"c{i}": 5 for i in range(50)}
