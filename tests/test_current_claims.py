"""The stored current claims as files land, and the reports that read them."""

import pytest
from pyspark.sql import functions as F

from claimsight.operators.standardize import latest_per_key, standardize_claims
from claimsight.plans import cleaning
from claimsight.sources import upserts


def same(found, expected):
    assert found.exceptAll(expected.select(found.columns)).count() == 0 == expected.select(found.columns).exceptAll(found).count()


def from_scratch(spark, folder):
    return standardize_claims(latest_per_key(cleaning.valid_claims(spark, folder)))


def test_late_records_rewrite_only_their_buckets(spark, small_dir, tmp_path):
    raw, landing = spark.read.parquet(f"{small_dir}/claims_raw.parquet"), str(tmp_path / "claims_raw.parquet")
    few = [r[0] for r in raw.where("claim_id LIKE 'CLM%'").select("claim_id").distinct().orderBy("claim_id").limit(2).collect()]
    late = raw.where(F.col("claim_id").isin(few))
    raw.where(~F.coalesce(F.col("claim_id").isin(few), F.lit(False))).repartition(3).write.parquet(landing)
    before = cleaning.current_claims_table(spark, str(tmp_path)).folders()
    same(cleaning.current_clean_claims(spark, str(tmp_path)), from_scratch(spark, str(tmp_path)))

    # once as they are, then an older version of one claim, which must change nothing
    late.write.mode("append").parquet(landing)
    after = cleaning.current_claims_table(spark, str(tmp_path)).folders()
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2 < len(after)
    older = late.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 9000 DAYS")).withColumn("status", F.lit("Denied"))
    older.limit(1).write.mode("append").parquet(landing)
    found = cleaning.current_clean_claims(spark, str(tmp_path))
    same(found, from_scratch(spark, str(tmp_path)))
    assert found.where("year(received_at) < 2010").count() == 0
    assert cleaning.current_claims_table(spark, str(tmp_path)).folders().keys() == after.keys()


def test_replaced_files_build_the_table_anew(spark, small_dir, tmp_path):
    raw, landing = spark.read.parquet(f"{small_dir}/claims_raw.parquet"), str(tmp_path / "claims_raw.parquet")
    raw.limit(300).write.parquet(landing)
    first = cleaning.current_clean_claims(spark, str(tmp_path)).count()
    raw.limit(100).write.mode("overwrite").parquet(landing)
    found = cleaning.current_clean_claims(spark, str(tmp_path))
    assert 0 < found.count() < first
    same(found, from_scratch(spark, str(tmp_path)))


def test_large_buckets_are_written_by_several_tasks(spark, small_dir, tmp_path, monkeypatch):
    spark.read.parquet(f"{small_dir}/claims_raw.parquet").write.parquet(str(tmp_path / "claims_raw.parquet"))
    monkeypatch.setattr(upserts, "FILE_BYTES", 1000)
    stored = cleaning.current_claims_table(spark, str(tmp_path)).read()
    files = stored.groupBy(F.input_file_name().alias("file")).count().agg(F.count("*"), F.max("count")).first()
    assert files[0] > 16 and files[1] < stored.count() / 16
    same(stored.drop("landed", "bucket"), from_scratch(spark, str(tmp_path)))
