"""The corpus pipeline over a small folder."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_finish(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, small_dir).write.parquet(os.path.join(tmp_path, name))
        docs = spark.read.parquet(os.path.join(tmp_path, name))
        assert docs.columns == columns and 0.6 * before < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.pack(spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == before


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
