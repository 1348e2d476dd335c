import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = left.count()
        left = stage(spark, left, small)
        assert left.schema == docs.schema, name
        assert 0.6 * before < left.count() <= before, name
    mixed = corpus_pipeline.run(spark, small)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.join(docs, "doc_id", "left_anti").isEmpty() and not mixed.isEmpty()


def test_odd_rows(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (2, "the house is small and the dog is old", "en", "a", 5), (2, "the house is small and the dog is old", "en", "a", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {None, 2}
