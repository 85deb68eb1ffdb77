"""The article store as append-only tables.

Parquet has no in-place update and a job must never overwrite the table it is
reading, so the store is kept as:

* ``base``: the article table as delivered (read-only),
* ``appended``: rows inserted by ingestion passes, partitioned by batch,
* ``revised``: rows that replace appended ones, partitioned by batch,
* ``categories``, ``links`` and ``texts``: updates of these, partitioned by batch.

``articles()`` presents the current store: base and appended rows, with the
latest batch's category, links and text applied per id. Every write replaces only
its own batch partition, so replaying a batch id rewrites the same rows and
never duplicates them.

``compact`` merges all of this into a new version of the store under a common
folder, and ``current_version`` opens the newest complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.sources.tables import SCHEMAS

LINK_STRUCT = T.ArrayType(T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("url", T.StringType()),
]))

_BATCH = T.StructField("batch", T.LongType())
APPENDED_SCHEMA = T.StructType(SCHEMAS["articles"].fields + [T.StructField("links", LINK_STRUCT), _BATCH])
CATEGORIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("classifiedcategory", T.StringType()),
    _BATCH,
])
LINKS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("links", LINK_STRUCT),
    T.StructField("wikilinks", T.StringType()),
    _BATCH,
])
TEXTS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("articletext", T.StringType()), _BATCH])
TABLES = {
    "appended": APPENDED_SCHEMA, "revised": APPENDED_SCHEMA, "categories": CATEGORIES_SCHEMA, "links": LINKS_SCHEMA, "texts": TEXTS_SCHEMA,
}
VERSIONS_SCHEMA = "version long, location string"


class DuplicateIdError(RuntimeError):
    """Raised when rows to append carry an id the store already holds."""


def _write_batch(df: DataFrame, location: str, many: bool = False) -> None:
    """Write rows into the partitions of their batches. With ``many`` batches, each one's
    rows are brought together first, or every task would add a file to nearly every batch.
    The number of partitions is given, as Spark would otherwise leave so many small files
    to a few tasks."""
    if many:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "batch")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(location)
    )


def _with_links(rows: DataFrame) -> DataFrame:
    links = F.col("links") if "links" in rows.columns else F.lit(None).cast(LINK_STRUCT)
    return rows.select(*SCHEMAS["articles"].names, links.alias("links"))


class ArticleStore:
    """An article store over a read-only base table and append-only deltas."""

    def __init__(self, spark: SparkSession, base: str | DataFrame, location: str):
        self.spark = spark
        self._base = base
        self.location = location.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, base: str | DataFrame, location: str) -> "ArticleStore":
        """Start a store at ``location`` with empty delta tables."""
        store = cls(spark, base, location)
        cls.create_updates(spark, store.location)
        return store

    @staticmethod
    def create_updates(spark: SparkSession, location: str) -> None:
        """Write the empty tables that batches are added to."""
        for name, schema in TABLES.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{location}/{name}")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def base(self) -> DataFrame:
        if isinstance(self._base, DataFrame):
            return self._base.select(*SCHEMAS["articles"].names)
        return self.spark.read.schema(SCHEMAS["articles"]).parquet(self._base).select(*SCHEMAS["articles"].names)

    def appended(self, exclude_batch: int | None = None) -> DataFrame:
        """Appended rows, each as its latest revision left it, with the batch that wrote it."""
        df, revised = self._read("appended", APPENDED_SCHEMA), self._read("revised", APPENDED_SCHEMA)
        if exclude_batch is not None:
            df, revised = (rows.where(F.col("batch") != exclude_batch) for rows in (df, revised))
        latest = revised.groupBy("id").agg(F.max("batch").alias("batch"))
        return df.join(latest, "id", "left_anti").unionByName(revised.join(latest, ["id", "batch"], "left_semi")).select(*APPENDED_SCHEMA.names)

    def stored_rows(self, exclude_batch: int | None = None) -> DataFrame:
        """Base and appended rows as stored, before label and link updates."""
        return self.base().unionByName(self.appended(exclude_batch).select(*SCHEMAS["articles"].names))

    def category_updates(self) -> DataFrame:
        """The latest category update per id."""
        upd = self._read("categories", CATEGORIES_SCHEMA)
        return upd.groupBy("id").agg(F.max_by("classifiedcategory", "batch").alias("_category"))

    def link_updates(self) -> DataFrame:
        """The latest link update per id."""
        upd = self._read("links", LINKS_SCHEMA)
        return upd.groupBy("id").agg(
            F.max_by("wikilinks", "batch").alias("_wikilinks"), F.max_by("links", "batch").alias("links")
        )

    def text_updates(self) -> DataFrame:
        """The latest text update per id."""
        return self._read("texts", TEXTS_SCHEMA).groupBy("id").agg(F.max_by("articletext", "batch").alias("_text"))

    def articles(self) -> DataFrame:
        """The current store: every stored row with its latest label, links and text."""
        rows = self.stored_rows()
        cur = (
            rows.join(self.category_updates(), "id", "left")
            .join(self.link_updates(), "id", "left")
            .join(self.text_updates(), "id", "left")
            .withColumn("articletext", F.coalesce("_text", "articletext"))
            .withColumn("classifiedcategory", F.coalesce("_category", "classifiedcategory"))
            .withColumn(
                "wikilinks", F.when(F.col("links").isNotNull(), F.col("_wikilinks")).otherwise(F.col("wikilinks"))
            )
        )
        return cur.select(*SCHEMAS["articles"].names)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append new article rows as batch ``batch``, with their ``links`` if they have any yet.

        Fails, writing nothing, when an id is already stored by another batch or
        repeated among the rows.
        """
        rows = _with_links(rows)
        clash = rows.join(self.stored_rows(exclude_batch=batch).select("id"), "id", "left_semi")
        if clash.limit(1).count() > 0:
            raise DuplicateIdError("rows to append reuse ids already in the article store")
        repeated = rows.groupBy("id").count().where("count > 1")
        if repeated.limit(1).count() > 0:
            raise DuplicateIdError("rows to append repeat an id")
        _write_batch(rows.withColumn("batch", F.lit(batch).cast("long")), f"{self.location}/appended")

    def revise(self, rows: DataFrame, batch: int) -> None:
        """Replace appended rows by ``rows`` with the same ids, as batch ``batch``."""
        _write_batch(_with_links(rows).withColumn("batch", F.lit(batch).cast("long")), f"{self.location}/revised")

    def update_categories(self, updates: DataFrame, batch: int | str) -> None:
        """Record labels ``(id, classifiedcategory)`` as batch ``batch`` (a number,
        or the name of a column holding each row's batch); ids not in the store
        are ignored."""
        known = updates.join(self.stored_rows().select("id"), "id", "left_semi")
        batch_col = F.col(batch) if isinstance(batch, str) else F.lit(batch)
        _write_batch(
            known.select("id", "classifiedcategory", batch_col.cast("long").alias("batch")),
            f"{self.location}/categories",
            many=isinstance(batch, str),
        )

    def update_links(self, updates: DataFrame, batch: int | str) -> None:
        """Record links ``(id, links, wikilinks)`` as batch ``batch`` (a number or
        the name of a column holding each row's batch)."""
        known = updates.join(self.stored_rows().select("id"), "id", "left_semi")
        batch_col = F.col(batch) if isinstance(batch, str) else F.lit(batch)
        _write_batch(
            known.select("id", "links", "wikilinks", batch_col.cast("long").alias("batch")),
            f"{self.location}/links",
            many=isinstance(batch, str),
        )

    def update_pages(self, updates: DataFrame, batch: int) -> None:
        """Record new texts with their topics and links: ``(id, articletext, classifiedcategory, links, wikilinks)``.

        Texts are written last. If a run dies before that, its articles still have
        their old texts, so the next run finds them changed and writes all three again.
        """
        self.update_categories(updates, batch)
        self.update_links(updates, batch)
        known = updates.join(self.stored_rows().select("id"), "id", "left_semi")
        _write_batch(known.select("id", "articletext", F.lit(batch).cast("long").alias("batch")), f"{self.location}/texts")


class CompactedStore(ArticleStore):
    """A store whose base is one merged table, with a folder for each crawl date."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, f"{location}/base", location)

    def dated_articles(self) -> DataFrame:
        """The merged rows with their typed ``links`` and ``crawl_date``.

        A filter on ``crawl_date`` reads only the folders of its dates.
        """
        schema = T.StructType([*APPENDED_SCHEMA.fields[:-1], T.StructField("crawl_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(f"{self.location}/base")


def _merged(store: ArticleStore) -> DataFrame:
    """The store's current rows with their typed links, as updates or the appended rows hold them."""
    if isinstance(store, CompactedStore):
        first = store.dated_articles().select("id", "links")
        known = first.unionByName(store.appended().select("id", "links")).where("links is not null")
    else:
        known = store.appended().select("id", "links").where("links is not null")
    updated = store.link_updates().select("id", F.col("links").alias("_updated"))
    links = known.join(updated, "id", "full").select("id", F.coalesce("_updated", "links").alias("links"))
    return store.articles().join(links, "id", "left")


def compact(store: ArticleStore, root: str) -> CompactedStore:
    """Merge the base, appended batches and updates of ``store`` into a new version below ``root``.

    The version is named in the log of ``root`` only after all its files are written,
    so ``current_version`` opens either the old version or the new one. The old one
    stays as it was, for readers that have it open; removing it is left to whoever
    keeps the folder. Batches written to the old version after this began are not in
    the new one, and a batch merged here can't be replayed there. Rows without a crawl
    time have a folder of their own. Crowded dates are split over several tasks.
    """
    spark, root = store.spark, root.rstrip("/")
    log = f"{root}/versions"
    spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("ignore").parquet(log)
    newest = spark.read.schema(VERSIONS_SCHEMA).parquet(log).agg(F.max("version")).first()[0] or 0
    location = f"{root}/version-{newest + 1}-{uuid.uuid4().hex[:12]}"
    rows = _merged(store).withColumn("crawl_date", F.to_date("crawleddatetime"))
    rows.hint("rebalance", "crawl_date").write.partitionBy("crawl_date").parquet(f"{location}/base")
    CompactedStore.create_updates(spark, location)
    spark.createDataFrame([(newest + 1, location)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return CompactedStore(spark, location)


def current_version(spark: SparkSession, root: str) -> CompactedStore:
    """The newest complete version below ``root``."""
    log = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root.rstrip('/')}/versions")
    return CompactedStore(spark, log.agg(F.max_by("location", "version")).first()[0])
