"""Declared schemas of the news tables and their readers.

Tables are Parquet files named ``<name>.parquet`` under one folder. Every read
declares its schema (no inference) and selects only the columns a job uses, so
that the scan reads just those columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "feed_registry": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("rsscategory", T.StringType()),
    ]),
    "feed_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "page_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", _TS),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "articles": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("pubdatetime", T.StringType()),
        T.StructField("hashoflink", T.LongType()),
        T.StructField("articletext", T.StringType()),
        T.StructField("crawled", T.BooleanType()),
        T.StructField("parentcategory", T.StringType()),
        T.StructField("crawleddatetime", _TS),
        T.StructField("classifiedcategory", T.StringType()),
        T.StructField("wikilinks", T.StringType()),
    ]),
    "corpus_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", _TS),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "gazetteer": T.StructType([
        T.StructField("phrase", T.StringType()),
        T.StructField("type", T.StringType()),
    ]),
    "wiki_titles": T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("page_id", T.LongType()),
    ]),
    "annotated_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    "title_redirects": T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("target_page_id", T.LongType()),
    ]),
    "recorded_responses": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("latency", T.LongType()),
    ]),
    "prediction_inbox": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", _TS),
        T.StructField("content", T.StringType()),
    ]),
}


# Ids of eight bytes each, up to which every task gets a copy.
COPIED_IDS = 1_000_000


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A table read from a few large files (or single row groups) yields fewer
    splits than cores and is spread round-robin; a table read from many files
    already has enough splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, optionally only some columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one row per ``snapshot_id``; repeated deliveries are exact copies.

    Repeats are rare, so they are looked for on the id column, and only their rows
    are shuffled. With very many of them, all rows are.
    """
    repeated = snapshots.groupBy("snapshot_id").count().where("count > 1").select("snapshot_id")
    found = repeated.limit(COPIED_IDS + 1).count()
    if found == 0:
        return snapshots
    if found > COPIED_IDS:
        return snapshots.repartition("snapshot_id").dropDuplicates(["snapshot_id"])
    ids = F.broadcast(repeated)
    copies = snapshots.join(ids, "snapshot_id", "left_semi").dropDuplicates(["snapshot_id"])
    return snapshots.join(ids, "snapshot_id", "left_anti").unionByName(copies)
