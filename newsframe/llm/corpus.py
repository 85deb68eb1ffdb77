"""What the corpus operators share: reading tables, splitting words, storing steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.session import run_folder
from newsframe.sources.tables import spread, table_path

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. bytes.split() splits on exactly these.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table with the columns it has, spread over at least all cores."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def store_step(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written rows.

    Later steps then read finished files: a lost executor costs its running
    tasks, not the whole chain, and nothing is computed twice. The shuffle files
    behind the rows are freed at once, so a long job needs the disk of its largest
    step, not of all steps together.
    """
    folder = run_folder(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_bytes(column: str = "text") -> Column:
    """The text's UTF-8 bytes, empty for null, as Python steps receive it."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def words_of(text: Column) -> Column:
    """Array of the text's words, empty for null and blank texts."""
    parts = F.split(F.coalesce(text, F.lit("")), GAP)
    return F.filter(parts, lambda word: word != "")


def byte_values(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary Arrow column one at a time, without a list of all."""
    for value in column:
        yield value.as_py()
