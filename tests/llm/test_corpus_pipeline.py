from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    assert docs.groupBy("doc_id").count().where("count > 2").isEmpty()
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert batches.where("piece = 0").count() == sizes[-1]
