"""Find benchmark items inside training documents.

An item is contained in a document if at least ``threshold`` of its word shingles
occur there, however long the document is. Jaccard similarity, and with it the
usual MinHash banding, says nothing about a short item in a long text, so the
search works on containment directly:

1. Items are partitioned by size. An item's sketch is its smallest shingle
   hashes, just more of them than its size class can lose and still reach the
   threshold. A document that contains the item therefore has at least one.
2. Documents are searched for sketch hashes only. Since sketches hold the
   smallest hashes, most of a document's shingles are passed over at once.
3. Pairs found this way are verified on the shingles themselves.

Words are runs of letters and digits, without case, so punctuation, markup and
line breaks around a leaked passage don't hide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import read_corpus, store_step

SHINGLE_WORDS = 5
THRESHOLD = 0.8
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _plain_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _shingles(words: str, width: int, join) -> Column:
    """``join`` of every ``width`` neighbouring words; of all words if there are fewer."""
    every = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))),
        lambda first, at: join([first, *[F.get(F.col(words), at + step) for step in range(1, width)]]),
    )
    short = F.array(join([F.coalesce(F.get(F.col(words), F.lit(step)), F.lit("")) for step in range(width)]))
    return F.when(F.size(words) >= width, every).when(F.size(words) > 0, short).otherwise(F.slice(every, 1, 0))


def _hashed(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _joined(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)


def item_sketches(items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``item_id``, ``hash``: the smallest shingle hashes of each item, by its size class.

    A class holds the items with up to a power of two of different shingles. Of
    its largest, ``(1 - threshold)`` may be missing from a document; the sketch has
    one hash more.
    """
    hashes = F.array_distinct(_shingles("words", width, _hashed))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    return (
        items.select("item_id", _plain_words(F.col("text")).alias("words"))
        .select("item_id", hashes.alias("hashes")).where(F.size("hashes") > 0)
        .withColumn("sketch_size", (F.floor((1 - threshold) * largest + 1e-9) + 1).cast("int"))
        .select("item_id", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), F.col("sketch_size"))).alias("hash"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``shared`` (different shingles of the item found
    in the document), ``item_shingles`` and ``containment``, once for each pair of ids.
    Null and blank texts contain nothing and are contained in nothing. An item with
    fewer words than a shingle is only found in a document that has the same words
    and no others. Rows with a null id are left out. Of rows that share an id, the one
    with the highest containment counts. Without documents or items there are no rows.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null")
    sketches = store_step(item_sketches(items, width, threshold), "leaks")
    highest = sketches.agg(F.max("hash")).first()[0]
    found = (
        docs.select("doc_id", _plain_words(F.col("text")).alias("words"))
        .select("doc_id", _shingles("words", width, _hashed).alias("hashes"))
        .select("doc_id", F.explode(F.filter("hashes", lambda value: value <= F.lit(highest).cast("long"))).alias("hash"))
        .join(sketches, "hash").select("doc_id", "item_id").distinct()
    )
    found = store_step(found, "leaks")
    own = (
        items.select("item_id", _plain_words(F.col("text")).alias("words"))
        .select("item_id", F.array_distinct(_shingles("words", width, _joined)).alias("wanted"))
    )
    shared = F.size(F.array_intersect("wanted", "shingles"))
    # Few documents have a candidate, so their texts are met by the pairs, not the other way round.
    texts = (
        docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", _plain_words(F.col("text")).alias("words"))
        .select("doc_id", _shingles("words", width, _joined).alias("shingles"))
    )
    return (
        texts.join(found, "doc_id").join(own, "item_id")
        .select("doc_id", "item_id", shared.alias("shared"), F.size("wanted").alias("item_shingles"))
        .where(F.col("shared") >= F.lit(threshold) * F.col("item_shingles") - 1e-9)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("shared", "item_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.shared", "best.item_shingles", (F.col("best.shared") / F.col("best.item_shingles")).alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
