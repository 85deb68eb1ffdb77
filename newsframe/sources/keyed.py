"""Documents keyed by article id: exports for a separate scorer and dropped
prediction files.

A keyed file is named by the article id, with or without an extension
(``42`` or ``42.txt``), or sits in an ``id=<n>`` folder. Names starting with ``_`` or ``.`` are hidden files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _id_from_path(path: Column) -> Column:
    name = F.element_at(F.split(path, "/"), -1)
    stem = F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    folder_id = F.regexp_extract(path, r"/id=([0-9]+)/[^/]*$", 1)
    digits = F.when(folder_id != "", folder_id).when(stem.rlike(r"^[0-9]+$"), stem)
    hidden = name.startswith("_") | name.startswith(".")
    return F.when(~hidden, digits.try_cast("long"))


def keyed_files(files: DataFrame) -> DataFrame:
    """``path, id, text, modification_time`` for file rows ``(path, content,
    modification_time)`` whose name yields an id; other files are ignored.
    Several files may name the same id."""
    ided = files.select(
        "path", _id_from_path(F.col("path")).alias("id"), F.col("content").alias("text"), "modification_time"
    )
    return ided.where(F.col("id").isNotNull())


def read_keyed_files(spark: SparkSession, location: str) -> DataFrame:
    """Read every file under ``location`` whole, keyed by its id."""
    raw = spark.read.text(location, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modification_time"),
    )
    return keyed_files(raw)


def export_documents(df: DataFrame, location: str) -> DataFrame:
    """Write documents (``id``, ``text``) as Parquet, which keeps every text as it is,
    and return them as written."""
    df.select("id", "text").write.parquet(location)
    return df.sparkSession.read.schema("id long, text string").parquet(location)


def latest_label_per_id(keyed: DataFrame) -> DataFrame:
    """Per id, the label of the newest file (ties to the greatest path): the
    text with surrounding white space removed; empty labels are ignored."""
    labelled = keyed.withColumn("label", F.regexp_replace("text", r"^\s+|\s+$", "")).where(F.col("label") != "")
    best = F.max(F.struct("modification_time", "path", "label"))
    return labelled.groupBy("id").agg(best.alias("b")).select(
        "id", F.col("b.label").alias("classifiedcategory"), F.col("b.path").alias("path")
    )
