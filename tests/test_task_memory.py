"""What a task holds at once must not follow the number of documents, nor the files of a
store the number of tasks. All texts are made up for the test."""

from __future__ import annotations

import tracemalloc
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from newsframe.functions import porter
from newsframe.operators import entities as ent
from newsframe.operators import naive_bayes as nb
from newsframe.operators import terms
from newsframe.plans import linking as lnk
from newsframe.sources.store import ArticleStore
from newsframe.sources.tables import SCHEMAS


def test_training_counts_words_by_label_only(spark, monkeypatch):
    plans = []

    def keep_plan(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(nb, "written", keep_plan)
    docs = spark.createDataFrame([("a", "x", "goal goal team"), ("b", "x", "goal"), ("c", "y", "")], "path string, label string, text string")
    model = nb.train_naive_bayes(docs, doc_key="path")
    assert sorted(r["count"] for r in model.weights.where("label = 'x'").collect()) == [1, 3]
    assert len(plans) == 1 and "_doc" not in plans[0]


def test_tagged_articles_stay_in_many_partitions(spark):
    articles = spark.createDataFrame([(n, "Ada met Bo") for n in range(50)], "id long, articletext string")
    tagged = lnk.tag_articles(articles, spark.createDataFrame([("Ada", "PERSON")], SCHEMAS["gazetteer"]))
    held = [r["count"] for r in tagged.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 50 and len(held) > 4


def test_later_layers_fill_gaps_only(spark):
    tags = spark.createDataFrame([(["A", "O", "O", "O"], ["B", "B", "A", "O"])], "first array<string>, second array<string>")
    expected = {"normal": [("A", 1), ("B", 2), ("O", None), ("O", None)], "high_recall": [("A", 1), ("B", 2), ("A", 2), ("O", None)]}
    for mode, rows in expected.items():
        merged = ent.merge_layers([F.col("first"), F.col("second")], [["A"], ["A", "B"]], mode)
        assert [tuple(r) for r in tags.select(merged.alias("merged")).first().merged] == rows


def test_each_of_many_batches_is_one_file(spark, tmp_path):
    base = spark.createDataFrame([], SCHEMAS["articles"])
    store = ArticleStore.create(spark, base, str(tmp_path))
    rows = spark.range(0, 60, numPartitions=6).select("id", (F.col("id") % 5).alias("pass"), F.lit("sports").alias("classifiedcategory"))
    store.stored_rows = lambda: rows
    store.update_categories(rows, batch="pass")
    assert {len(list(Path(tmp_path, "categories", f"batch={n}").glob("*.parquet"))) for n in range(5)} == {1}
    assert store.category_updates().count() == 60


def test_stemming_a_batch_makes_no_string_for_each_word():
    lists = pa.array([["running", "ponies", None], None, [], ["ponies"]], pa.list_(pa.string()))
    assert porter.stem_lists(lists).to_pylist() == [["run", "poni", None], None, [], ["poni"]]
    assert porter.stem_lists(lists[1:]).to_pylist() == [None, [], ["poni"]]
    many = pa.array([["running", "ponies"] * 100] * 2000, pa.list_(pa.string()))
    tracemalloc.start()
    stems = porter.stem_lists(many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert stems[1999].as_py() == ["run", "poni"] * 100 and peak < 1_000_000


def test_stemming_gets_long_texts_in_small_batches(spark, monkeypatch):
    batch_rows = F.arrow_udf(lambda lists: pa.array([len(lists)] * len(lists), pa.int32()), "int")
    monkeypatch.setattr(terms, "_stem_arrays", batch_rows)
    docs = spark.range(0, 2000, numPartitions=1).select(F.array_repeat(F.lit("running"), 2000).alias("words"))
    assert terms.restem_arrays(docs, "words", "rows").agg(F.max("rows")).first()[0] < 500
