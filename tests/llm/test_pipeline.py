"""The corpus pipeline over a small table folder, stage by stage."""

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        count = docs.count()
        assert 0.5 * left < count <= left, name
        assert docs.columns == columns or (name, stage) == corpus_pipeline.STAGES[-1]
        left = count
    assert docs.filter("n_tokens < 1").count() == 0
