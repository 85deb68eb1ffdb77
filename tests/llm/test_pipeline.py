"""The corpus pipeline stage by stage over the smallest tables."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_narrow_the_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 and counts[4] > 0
    shards = STAGES[-1][1](spark, docs, sf0001).collect()
    assert {r.doc_id for r in shards} == {r.doc_id for r in docs.collect()}


def test_whole_run(spark, sf0001):
    assert run(spark, sf0001).count() > 0
