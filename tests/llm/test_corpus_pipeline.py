"""The corpus pipeline, stage by stage."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet").cache()
    extra = docs.selectExpr("*", "'x' as n_words").unionByName(spark.createDataFrame(
        [(None, None), (-1, ""), (-2, "12 %% 34"), (-3, "Эта строка не на знакомом языке")], "doc_id long, text string"), True)
    before = extra.unionByName(extra.limit(3))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder).cache()
        assert after.columns == before.columns and after.schema["doc_id"] == before.schema["doc_id"]
        ids = [r["doc_id"] for r in after.select("doc_id").collect()]
        if name == "language identification":
            assert len(ids) == docs.count() + 3 and min(ids) >= 0
        if name == "near-duplicate removal":
            assert len(ids) == len(set(ids)) < docs.count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(ids)


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
