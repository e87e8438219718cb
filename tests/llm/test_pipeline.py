"""The corpus pipeline and its stages on made-up odd rows and on an empty table."""

import corpus_pipeline


def test_stages_take_odd_rows(spark, odd_docs, scratch):
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as long) n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 1, 0), (10, 1, 0), (11, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    leaked = docs.where("doc_id = 10").first().text[300:500]
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        left[name] = [r.doc_id for r in result.collect()]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
    assert left["near copies"].count(1) == 1 and not {2, 3} & set(left["near copies"])
    assert len(left["repeated passages"]) == docs.count()
    assert 10 not in left["benchmark leaks"] and len(left["benchmark leaks"]) == docs.count() - 1
    whole = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in whole.collect()} <= {r.doc_id for r in docs.collect()} - {2, 3, 10}


def test_stages_take_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
