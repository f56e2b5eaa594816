"""The corpus pipeline on a small source folder made up for the test."""

import os

import corpus_pipeline


def test_stages_drop_what_they_should(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    odd = spark.createDataFrame([(None, None, None, None, None)] * 2, docs.schema)
    docs = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, medium_dir), "test-stage")
        assert docs.columns == columns
        assert 0.5 * kept < docs.count() <= kept + 2, name
        kept = docs.count()
    assert docs.where("text IS NULL").count() <= 1
    packed = corpus_pipeline.pack(spark, docs, medium_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_table_passes_through(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, medium_dir).count() == 0
