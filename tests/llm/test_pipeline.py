"""All stages from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_they_keep(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, ids = docs.columns, {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
        left = {row.doc_id for row in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        assert docs.columns == columns or name == "packing"
        ids = left
    fills = docs.groupBy("sequence_id").sum("length").collect()
    assert all(0 < row["sum(length)"] <= 1024 for row in fills)


def test_run_on_odd_documents(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert pieces.count() > 0
    assert pieces.filter("doc_id IS NULL OR length < 1 OR offset + length > 1024").count() == 0
