"""Cases that only show in larger or differently stored tables: rankings over many
partitions, tables stored as folders, and ingestion passes with nothing to report.

Feeds, pages and articles are made up for the test.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from newsframe.operators.articles import newest_first
from newsframe.plans.ingestion import ingest_pass, run_ingest_pass
from newsframe.sources.keyed import export_documents
from newsframe.sources.store import ArticleStore
from newsframe.sources.tables import SCHEMAS

FOLDER_TABLES = ["articles", "prediction_inbox", "gazetteer", "wiki_titles"]


def test_every_row_is_ranked_once(spark):
    rows = spark.range(0, 30_000, numPartitions=13).select(
        "id", F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(5000))).alias("crawleddatetime"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 20).alias("articletext"),
    )
    ranked = newest_first(rows, None)
    got = ranked.select("id", "crawleddatetime", "rank", F.length("articletext").alias("size")).collect()
    expected = sorted(got, key=lambda r: (r.crawleddatetime, r.id), reverse=True)
    assert len(got) == 30_000 and all(r.size == 1280 for r in got)
    assert [r["rank"] for r in expected] == list(range(1, 30_001))


def _pass(spark, items: str, pages: list):
    at = datetime(2026, 3, 2, 1)
    feeds = spark.createDataFrame([(1, 10, "f", at, 200, None, f"<rss><channel>{items}</channel></rss>")], SCHEMAS["feed_snapshots"])
    fetched = [(n, url, at, 200, None, body) for n, (url, body) in enumerate(pages)]
    registry = spark.createDataFrame([(10, "f", "news")], SCHEMAS["feed_registry"])
    folder = tempfile.mkdtemp(prefix="pass-", dir="/tmp")
    store = ArticleStore.create(spark, spark.createDataFrame([], SCHEMAS["articles"]), f"{folder}/store")
    snapshots = spark.createDataFrame(fetched, SCHEMAS["page_snapshots"])
    return [run_ingest_pass(spark, store, feeds, snapshots, registry, batch, f"{folder}/log") for batch in (1, 2)]


def test_pass_without_items(spark):
    for done in _pass(spark, "", []):
        assert done.inserted.collect() == [] and done.rejects.collect() == []
        assert [tuple(r) for r in done.stats.collect()] == [(0,) * 8]


def test_pass_without_rejects_and_a_second_one(spark):
    first, second = _pass(spark, "<item><link>https://x.test/a</link></item>", [("https://x.test/a", "<p>Alpha</p>")])
    assert [r.articletext for r in first.inserted.collect()] == ["Alpha"]
    assert first.rejects.collect() == [] and second.rejects.collect() == []
    assert second.inserted.collect() == [] and second.stats.first()["stored"] == 1


def test_exported_texts_come_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    docs = [(1, "abc\n"), (2, "\n"), (3, ""), (4, None), (5, "a\r\nb")]
    assert sorted(map(tuple, export_documents(spark.createDataFrame(docs, "id long, text string"), f"{folder}/docs").collect())) == docs
