"""The pipeline from end to end, on odd rows."""

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, scratch, data_root):
    # Made-up documents; the second copies the first, the fourth holds the benchmark's passage.
    text = " ".join(f"word{i} of the text" for i in range(60))
    passage = " ".join(f"question {i} asks for" for i in range(12))
    rows = [(1, text, "en", "a", 1), (2, text, "en", "a", 1), (3, "und noch ein Text", "de", None, 1), (4, f"see {passage} here", None, "a", 1), (5, None, "en", "a", None), (6, "123", "en", "a", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 3}


def test_stages_keep_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").dtypes == docs.dtypes
