"""Feed ingestion jobs over a folder of news tables.

``ingest_pass`` is the batch job: fetched feed documents and pages in, new
article rows appended to the store, with rejects and counters as side
outputs. The other jobs expose its stages and the feed monitoring reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.functions.text import link_key
from newsframe.operators import feeds as fd
from newsframe.operators import history
from newsframe.operators import ingest as ing
from newsframe.operators.articles import migrated_articles, with_global_rank
from newsframe.session import run_folder, written
from newsframe.sources.keyed import keyed_files, latest_label_per_id
from newsframe.sources.store import ArticleStore, compact
from newsframe.sources.tables import SCHEMAS, read_table, table_path


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_registry")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.explode_feed_items(_feeds(spark, data_dir))


def _plan(spark: SparkSession, data_dir: str) -> ing.IngestPass:
    stored = read_table(spark, data_dir, "articles", ["link"])
    return ing.plan_ingest_pass(_feeds(spark, data_dir), _pages(spark, data_dir), stored, _registry(spark, data_dir))


@dataclass
class PassResult:
    """What one executed pass wrote: its parsed items, their outcomes, new rows, rejects and counters."""

    items: DataFrame
    outcomes: DataFrame
    inserted: DataFrame
    rejects: DataFrame
    stats: DataFrame


def _read_log(spark: SparkSession, location: str, like: DataFrame, batch: int) -> DataFrame:
    """One batch of a log table with the columns of ``like``, even if nothing was ever logged."""
    schema = T.StructType([*like.schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(location).where(F.col("batch") == batch).drop("batch")


def _write_batch(df: DataFrame, location: str, batch: int) -> None:
    """Write one batch of a log table, replacing what an earlier attempt wrote."""
    (
        df.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(location)
    )


def run_ingest_pass(
    spark: SparkSession,
    store: ArticleStore,
    feed_snapshots: DataFrame,
    page_snapshots: DataFrame,
    registry: DataFrame,
    batch: int,
    log_dir: str,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> PassResult:
    """Execute one pass against ``store`` as batch ``batch``.

    Parsed items, page texts and outcomes are written once and read back. The
    store's own batch is left out of the seen-link check, so that a replayed
    batch reproduces the same rows; rejects and counters replace their batch
    partition. ``finish`` may add topic and links to the new rows, which then
    enter the store in the same write.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{log_dir}/{name}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    stored = store.stored_rows(exclude_batch=batch).select("link")
    plan = ing.plan_ingest_pass(feed_snapshots, page_snapshots, stored, registry, keep=keep)
    store.append(keep(finish(plan.inserted), "articles"), batch)

    _write_batch(ing.rejects(plan.outcomes), f"{log_dir}/rejects", batch)
    _write_batch(ing.ingest_stats(plan.outcomes), f"{log_dir}/ingest_stats", batch)
    appended = store.appended().where(F.col("batch") == batch).select(*SCHEMAS["articles"].names)
    rej = _read_log(spark, f"{log_dir}/rejects", ing.rejects(plan.outcomes), batch)
    stats = _read_log(spark, f"{log_dir}/ingest_stats", ing.ingest_stats(plan.outcomes), batch)
    return PassResult(plan.items, plan.outcomes, appended, rej, stats)


SOURCES_SCHEMA = "id long, first struct<fetched_at: timestamp_ntz, feed_id: long, snapshot_id: long, item_pos: int>, batch long"


def revise_with_earlier_items(
    spark: SparkSession, store: ArticleStore, done: PassResult, registry: DataFrame, batch: int, log_dir: str
) -> None:
    """Let items of ``batch`` replace rows that earlier batches stored from later occurrences of their links.

    A narrow log of the occurrence behind each stored row tells which rows these
    are; most batches have none. Their text, topic and links stay, as they
    depend on the page alone.
    """
    sources = f"{log_dir}/sources"
    firsts = (
        done.items.where(F.col("link") != "").groupBy(link_key(F.col("link")).alias("id")).agg(F.min(F.struct(*ing.ITEM_ORDER)).alias("first"))
    )
    inserted = done.outcomes.where(F.col("outcome") == "inserted").select(link_key(F.col("link")).alias("id"), F.struct(*ing.ITEM_ORDER).alias("first"))
    spark.createDataFrame([], SOURCES_SCHEMA).write.mode("ignore").parquet(sources)
    logged = spark.read.schema(SOURCES_SCHEMA).parquet(sources).where(F.col("batch") != batch)
    known = logged.groupBy("id").agg(F.min("first").alias("_known"))
    earlier = firsts.join(known, "id").where("first < _known").select("id", "first")
    _write_batch(inserted.union(earlier), sources, batch)

    revised = spark.read.schema(SOURCES_SCHEMA).parquet(sources).where(F.col("batch") == batch).join(known, "id", "left_semi")
    if revised.isEmpty():
        return
    items = done.items.join(revised.select("id", "first.snapshot_id", "first.item_pos"), ["snapshot_id", "item_pos"])
    taken = ["title", "description", "content", "category", "pubdatetime", "parentcategory"]
    rows = store.appended(exclude_batch=batch).drop(*taken, "batch")
    store.revise(rows.join(ing.attach_feed_category(items, registry).select("id", *taken), "id"), batch)


def _run(spark: SparkSession, data_dir: str, job: str) -> tuple[ArticleStore, PassResult]:
    run = run_folder(spark, job)
    store = ArticleStore.create(spark, table_path(data_dir, "articles"), f"{run}/store")
    result = run_ingest_pass(
        spark, store, _feeds(spark, data_dir), _pages(spark, data_dir), _registry(spark, data_dir), 1, f"{run}/log"
    )
    return store, result


# --- stages ----------------------------------------------------------------


def read_feed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed registry as stored, with ``poll_rank``, the order feeds are polled in."""
    return with_global_rank(_registry(spark, data_dir), [F.col("feed_id")], "poll_rank")


def explode_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of each usable fetched feed document."""
    return _items(spark, data_dir)


def attach_feed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with their feed's registry category."""
    with_cat = ing.attach_feed_category(_items(spark, data_dir), _registry(spark, data_dir))
    return with_cat.select("snapshot_id", "item_pos", "feed_id", "link", "parentcategory")


def key_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct item link with its portable 64-bit key."""
    return ing.key_links(_items(spark, data_dir))


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose link is not yet stored."""
    stored = read_table(spark, data_dir, "articles", ["link"])
    return ing.unseen_items(_items(spark, data_dir), stored).select(
        "snapshot_id", "item_pos", "feed_id", "fetched_at", "link"
    )


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest usable page fetch per url."""
    return ing.latest_page_per_url(_pages(spark, data_dir))


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of every fetched page."""
    return ing.extract_article_text(_pages(spark, data_dir))


def item_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unseen item paired with its page text."""
    stored = read_table(spark, data_dir, "articles", ["link"])
    unseen = ing.unseen_items(_items(spark, data_dir), stored)
    return ing.item_page_text(unseen, ing.page_texts(_pages(spark, data_dir), unseen))


def ingest_item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and reason of every feed item in one pass."""
    return _plan(spark, data_dir).outcomes.select(
        "snapshot_id", "item_pos", "feed_id", "link", "outcome", "reason"
    )


def first_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each inserted link, the occurrence that supplies the stored row."""
    return ing.first_per_link(_plan(spark, data_dir))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of one pass, also appended to the run log."""
    return _run(spark, data_dir, "ingest")[1].stats


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item occurrences not saved, as appended to the rejects table."""
    return _run(spark, data_dir, "ingest")[1].rejects


def ingest_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch ingestion pass: the article rows it appended to the store."""
    return _run(spark, data_dir, "ingest")[1].inserted


def _row_digests(articles: DataFrame) -> DataFrame:
    """``id, digest`` of whole rows, in which NULL differs from every value."""
    return articles.select("id", F.sha2(F.to_json(F.struct(*sorted(articles.columns))), 256).alias("digest"))


def count_changed_rows(before: DataFrame, after: DataFrame) -> int:
    """Article rows that were added, removed or altered between two versions of a store."""
    old, new = _row_digests(before), _row_digests(after).withColumnRenamed("digest", "_new")
    return old.join(new, "id", "full").where(~F.col("digest").eqNullSafe(F.col("_new"))).count()


def ingest_pass_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same pass twice on one store; per run its counters and the store rows it changed."""
    run = run_folder(spark, "replay")
    store = ArticleStore.create(spark, table_path(data_dir, "articles"), f"{run}/store")
    inputs = _feeds(spark, data_dir), _pages(spark, data_dir), _registry(spark, data_dir)
    rows = []
    for number in (1, 2):
        before = f"{run}/before/run={number}"
        store.articles().write.parquet(before)
        stats = run_ingest_pass(spark, store, *inputs, number, f"{run}/log").stats.first()
        changed = count_changed_rows(spark.read.schema(SCHEMAS["articles"]).parquet(before), store.articles())
        rows.append((number, stats["items"], stats["inserted"], stats["not_saved"], stats["skipped"], store.articles().count(), changed))
    return spark.createDataFrame(
        rows, "run int, items long, inserted long, not_saved long, skipped long, store_rows long, changed_rows long"
    )


def append_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after one pass, original rows flagged ``is_new`` false."""
    store, _ = _run(spark, data_dir, "ingest")
    old = store.base().select("id", "link", "hashoflink", "crawleddatetime", F.lit(False).alias("is_new"))
    new = store.appended().select("id", "link", "hashoflink", "crawleddatetime", F.lit(True).alias("is_new"))
    return old.unionByName(new)


def compact_article_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one ingestion pass and the dropped topic predictions into a new version of the store."""
    store, _ = _run(spark, data_dir, "compaction")
    labels = latest_label_per_id(keyed_files(read_table(spark, data_dir, "prediction_inbox")))
    store.update_categories(labels.join(store.base().select("id"), "id", "left_semi"), 2)
    compacted = compact(store, f"{run_folder(spark, 'compaction')}/store")
    return compacted.dated_articles().select("id", "crawl_date", "link", "articletext", "classifiedcategory")


def migrate_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy article table anew with portable keys and typed columns; the old table stays as it was."""
    migrated = written(migrated_articles(read_table(spark, data_dir, "articles")), "migration")
    return migrated.select("id", "link", "hashoflink", "published_at", "links")


# --- monitoring ------------------------------------------------------------


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: fetches, failures, items, link-less items, distinct links, last good fetch."""
    return fd.feed_health_report(read_table(spark, data_dir, "feed_registry"), _feeds(spark, data_dir))


def feed_snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable feed documents with a reason; whole rows go to a quarantine table."""
    flagged = fd.feed_snapshot_quarantine(_feeds(spark, data_dir))
    out = f"{run_folder(spark, 'feed-quarantine')}/quarantine"
    flagged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("snapshot_id", "feed_id", "reason", "bad_item_count")


def cross_feed_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links syndicated across feeds."""
    return fd.cross_feed_duplicate_links(_items(spark, data_dir))


def retried_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page urls whose failed fetch was later recovered."""
    return fd.retried_page_fetches(_pages(spark, data_dir))


def publication_lag_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, seconds from publication to first sighting."""
    return fd.publication_lag_by_feed(_items(spark, data_dir))


def approx_distinct_links_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct links per feed."""
    return fd.approx_distinct_links_per_feed(_items(spark, data_dir))


def feed_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive fetches of a feed without a common link, between which articles may have been missed."""
    return history.polling_gaps(_items(spark, data_dir))


def page_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of every page's text, with the time it was first seen and when it was replaced."""
    return history.page_versions(_pages(spark, data_dir))


# --- reference SQL ---------------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs
# above with them.

FEED_REGISTRY_SQL = """
SELECT feed_id, url, rsscategory, CAST(row_number() OVER (ORDER BY feed_id) AS INTEGER) AS poll_rank
FROM feed_registry
"""

LATEST_PAGE_PER_URL_SQL = """
SELECT url, snapshot_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM page_snapshots)
  WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
) WHERE rn = 1
"""

RETRIED_PAGE_FETCHES_SQL = """
WITH s AS (
  SELECT DISTINCT snapshot_id, url, fetched_at, status, body FROM page_snapshots
), f AS (
  SELECT url, count(*) AS failed, min(fetched_at) AS first_failed_at FROM s
  WHERE status IS NULL OR status NOT BETWEEN 200 AND 299 OR body IS NULL GROUP BY url
)
SELECT f.url, f.failed, f.first_failed_at, min(s.fetched_at) AS recovered_at
FROM f JOIN s ON s.url = f.url
WHERE s.status BETWEEN 200 AND 299 AND s.body IS NOT NULL AND s.fetched_at > f.first_failed_at
GROUP BY ALL
"""
