"""The stages keep the documents' columns and their decisions take effect."""

import os

import corpus_pipeline


def test_stages_in_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for nth, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        if nth < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == columns
        path = f"{scratch}/stage-{nth}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
