"""All stages of the corpus pipeline in a row."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    kept = {r["doc_id"] for r in docs.collect()}
    encoded = corpus_pipeline.run(spark, folder)
    assert 0 < len(kept) < first
    assert {r["doc_id"] for r in encoded.where("restored").collect()} == kept
