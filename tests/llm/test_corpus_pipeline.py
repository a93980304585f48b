from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_document_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "12 34", None, None, 5)], docs.schema)
    docs = docs.unionByName(odd)
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, small_dir)
        left = {r.doc_id for r in result.select("doc_id").collect()}
        assert left and left <= ids
        if i == 0:
            assert ids - left == {-1, -2}
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
    assert corpus_pipeline.run(spark, small_dir).count() > 0


def test_texts_stay_when_no_language_is_labelled(spark):
    texts = ["some words", "漢字", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    left = corpus_pipeline.with_language(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {0, 1}


def test_stages_keep_columns_of_any_name(spark, small_dir):
    names = ["score", "entities", "pass", "taken", "a.b", "size", "lang_pred", "matches"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        added = ["pass_", "taken_"] if name == "source mix" else []
        assert result.columns == docs.columns + added
        rows = result.collect()
        assert rows and all(row[n] == f"{n}{row.doc_id}" for row in rows for n in names)
