"""The stages fit together and keep clean documents."""

import os

import corpus_pipeline


def test_documents_become_ids(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near copies", "personal data", "source mix"):
        assert stages[name](spark, docs, folder).columns == docs.columns
    kept = stages["toxicity"](spark, docs, folder).join(labels, "doc_id").where("toxic = 0").count()
    assert kept >= 0.95 * docs.join(labels, "doc_id").where("toxic = 0").count()
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "ids"] and encoded.count() > 100
