"""The stages of the corpus pipeline on a small folder."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import documents, prose


def test_stages(spark, tmp_dir):
    insult = " idiot"  # made up: marks the toxic texts of this test
    texts = [prose(i) + (insult if i % 4 == 0 else "") for i in range(200)] + [prose(1), "short", None]
    documents(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
        assert docs.columns == columns
    assert {r.doc_id for r in docs.collect()} == {i for i in range(200) if i % 4}
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in packed.collect()} == {i for i in range(200) if i % 4}
