"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Two documents are linked if their fingerprints
differ in at most ``max_bits`` bits, and groups are the connected components of
these links.

Finding the links takes three steps, none of which looks at all pairs:

1. Fingerprints are made distinct, so exact copies cost nothing further.
2. The 64 bits are cut into ``max_bits + 2`` blocks. Two linked fingerprints
   agree in at least two whole blocks, so each pair of blocks gives a bucket
   key, and linked fingerprints meet in a bucket. A bucket above a fixed size is
   cut into chunks and every two chunks meet in a task of their own.
3. In a bucket, each fingerprint's Hamming distances to a fixed set of pivot
   fingerprints are computed once. By the triangle inequality no coordinate of
   two linked fingerprints differs by more than ``max_bits``. Rows are sorted by
   the first coordinate, which ends the search early; the largest difference of
   the other coordinates discards most of the rest, and the bit distance itself
   is computed for the survivors only.

A bucket returns a spanning forest of its links instead of all of them, which
leaves the components unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, count, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.components import connected_components
from newsframe.llm.corpus import byte_values, read_corpus, store_step, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 16
# Distinct fingerprints of one bucket that one task compares with as many others.
CHUNK_ROWS = 4096
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text.

    A-Z is lower-cased, words are joined by single spaces into shingles, repeats
    included. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    width = min(shingle_words, len(words))
    hashes = (
        xxhash.xxh64_intdigest(line[start:end - 1], HASH_SEED)
        for start, end in zip(starts, starts[width:])
    )
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), dtype="<u8")):
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(text, shingle_words) for text in byte_values(batch.column("text"))),
                dtype=np.uint64, count=batch.num_rows,
            )
            yield pa.record_batch([batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def pivots(number: int = PIVOTS) -> np.ndarray:
    """The reference fingerprints: the same pseudo-random ones in every task."""
    return np.random.default_rng(64).integers(0, 1 << 64, size=number, dtype=np.uint64)


def bucket_masks(max_bits: int) -> list[int]:
    """Bit masks of every two of ``max_bits + 2`` blocks, as signed longs."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(end)) - (1 << int(start)) for start, end in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets that rows ``a`` and ``b`` belong to, pair by pair."""
    while True:
        ends_a, ends_b = root[a], root[b]
        apart = ends_a != ends_b
        if not apart.any():
            return
        root[np.maximum(ends_a, ends_b)[apart]] = np.minimum(ends_a, ends_b)[apart]
        while not np.array_equal(further := root[root], root):
            root[:] = further


def link_sorted(bucket: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the row at the root of its linked set within its bucket.

    Rows must be sorted by bucket, then by distance to the first pivot.
    """
    distances = np.bitwise_count(bits[:, None] ^ pivots()[None, :]).astype(np.int8)
    first = distances[:, 0]
    root = np.arange(len(bits))
    rows = root.copy()
    for step in count(1):
        rows = rows[rows + step < len(bits)]
        later = rows + step
        rows = rows[(bucket[rows] == bucket[later]) & (first[later] - first[rows] <= max_bits)]
        if not len(rows):
            return root
        a = rows[root[rows] != root[rows + step]]
        a = a[np.abs(distances[a] - distances[a + step]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= max_bits]
        _unite(root, a, a + step)


def _bucket_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            root = link_sorted(rows[0], rows[1].view(np.uint64), max_bits)
            below = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch([pa.array(rows[2][below]), pa.array(rows[2][root[below]])], names=["a", "b"])

        for batch in batches:
            new = np.stack([batch.column(name).to_numpy() for name in ("bucket", "bits", "id")])
            held = np.concatenate([held, new], axis=1)
            # The last bucket may go on in the next batch.
            whole = int(np.argmax(held[0] == held[0, -1])) if held.shape[1] else 0
            if whole:
                yield linked(np.ascontiguousarray(held[:, :whole]))
                held = held[:, whole:]
        yield linked(np.ascontiguousarray(held))

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (``bits``, ``id``).

    Enough links are returned to connect all that differ in at most ``max_bits``.
    """
    keys = F.array(*[
        F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(mask)))
        for number, mask in enumerate(bucket_masks(max_bits))
    ])
    keyed = distinct.select(F.explode(keys).alias("key"), "bits", "id")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / chunk_rows)
    own = F.pmod(F.xxhash64("bits"), chunks)
    met = (
        keyed.join(sizes, "key")
        .select("key", "bits", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "bits", "id")
    )
    first_pivot = int(pivots()[0].astype(np.int64))
    return (
        met.repartition("bucket")
        .sortWithinPartitions("bucket", F.bit_count(F.col("bits").bitwiseXOR(F.lit(first_pivot))))
        .mapInArrow(_bucket_links(max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links, a document's
    own id included. Null and blank texts have fingerprint zero and are linked
    like any other; a null ``doc_id`` is kept and gets its group's smallest id.
    Repeated rows stay repeated, other columns are not looked at, and an empty
    table gives no rows.
    """
    marked = store_step(with_fingerprints(docs, shingle_words), "simhash")
    distinct = store_step(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash")
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), max_bits), "simhash")
    labelled = distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(labelled, "bits").select("doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id")


def hex_digits(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_corpus(spark, data_dir))
