"""The labelled training corpus: raw folders, JSON lines and counts.

A corpus is a folder per label holding one Latin-1 document per file. Files
are read as bytes and decoded as ISO-8859-1 in Spark (one character per byte,
never failing); whole-text readers would corrupt Latin-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

CORPUS_SCHEMA = T.StructType([T.StructField("label", T.StringType()), T.StructField("text", T.StringType())])


def labelled_documents(files: DataFrame) -> DataFrame:
    """``path, label, name, text`` from file rows ``(path, content binary)``: the
    label is the folder that directly holds the file."""
    parts = F.split("path", "/")
    return files.select(
        "path",
        F.element_at(parts, -2).alias("label"),
        F.element_at(parts, -1).alias("name"),
        F.decode("content", "ISO-8859-1").alias("text"),
    )


def read_labelled_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<label>/<name>`` files as labelled documents, whatever their
    extension or size."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(f"{root.rstrip('/')}/*/*")
    return labelled_documents(files.select("path", "content"))


def write_corpus_jsonl(corpus: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``label, text`` as one JSON object per line. Appending twice
    duplicates the corpus, as the folder-to-JSON step always did."""
    corpus.select("label", "text").write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_corpus_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines as ``label, text``; a malformed line or a missing or null
    field fails the job instead of being skipped."""
    df = spark.read.schema(CORPUS_SCHEMA).option("mode", "FAILFAST").json(path)
    checked = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"corpus line without a string {c}"))).otherwise(F.col(c)).alias(c)
        for c in ("label", "text")
    ]
    return df.select(*checked)


def corpus_counts(corpus: DataFrame) -> DataFrame:
    """Documents per label plus a total row (label NULL), with each share of
    all documents."""
    counts = corpus.rollup("label").agg(F.count(F.lit(1)).alias("docs"), F.grouping_id().alias("_g"))
    # The rollup has one row per label plus one, so a single window partition is fine.
    total = F.sum(F.when(F.col("_g") == 1, F.col("docs"))).over(Window.partitionBy(F.lit(1)))
    return counts.select("label", "docs", (F.col("docs") / total).alias("share"))
