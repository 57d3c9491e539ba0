"""The corpus pipeline on made-up documents."""

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, corpus_rows, empty):
    docs = spark.createDataFrame(corpus_rows, empty.schema)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == empty.columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] > 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_an_empty_table_passes_every_stage(spark, empty):
    docs = empty
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
