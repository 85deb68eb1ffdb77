"""Labelled documents for training, and which of them are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.corpus import text_bytes


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def training_documents(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """Up to ``most`` labelled documents that are not held out: ``text`` (bytes), ``label``.

    The choice is random but fixed: the documents whose ids have the smallest
    hashes. ``held_out`` is a condition on ``doc_id``. The rows come in one
    partition, whose size ``most`` bounds, in a fixed order.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .repartition(1).sortWithinPartitions("doc_id", "label", "text").select("text", "label")
    )
