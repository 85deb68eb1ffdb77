"""Token shards in training order: fixed-length sequences at fixed places.

Documents are tokenised, laid end to end with an end-of-text token after each,
and cut into sequences of equal length. A keyed permutation gives every sequence
its slot in the training order, so the order is random but needs no sort of the
corpus and can be computed again from the key alone. Shard files hold ranges of
slots, one after another, with the same number of bytes for each. A training job
that stopped after slot ``s`` goes on at byte ``s % shard_sequences * stride`` of
shard ``s // shard_sequences``.

The permutation is a Feistel network over the next even number of bits; a result
beyond the last sequence is put through it again until it falls inside.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.llm.corpus import byte_values, read_corpus, store_step, text_bytes
from newsframe.session import run_folder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
ORDER_KEY = 42
ROUNDS = 6
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The pre-splitting pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ends each sequence in a shard file, as a token 0 that readers cut off.
RECORD_END = "\0\0"
SEQUENCES_AT_ONCE = 1024


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, bytes]:
    """The tokenizer and the two bytes of its end-of-text token."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("shards", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    return encoding, len(known).to_bytes(2, "little")


def encode(text: str, ranks: bytes) -> bytes:
    """The text's tokens and an end-of-text token, 16 bits each, little-endian."""
    encoding, end = _encoding(ranks)
    return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u2").tobytes() + end


def tokenise(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``tokens`` (end-of-text included), their number ``length``, and the
    place in the task's output: ``part`` and ``start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = [encode(text.decode("utf-8", "replace"), ranks) for text in byte_values(batch.column("text"))]
            lengths = np.array([len(one) // 2 for one in tokens], dtype=np.int64)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(tokens, pa.binary()), pa.array(lengths), pa.array(np.full(len(tokens), part)), pa.array(starts)],
                names=["doc_id", "tokens", "length", "part", "start"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, tokens binary, length long, part long, start long")


def slots(sequences: np.ndarray, number: int, key: int = ORDER_KEY) -> np.ndarray:
    """Places 0 to ``number`` - 1 of these sequences in the order that ``key`` gives."""
    half = np.uint64(max(1, ((number - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 64, size=ROUNDS, dtype=np.uint64)
    places = sequences.astype(np.uint64)
    outside = np.arange(len(places))
    while len(outside):
        left, right = places[outside] >> half, places[outside] & low
        for own in keys:
            mixed = (right ^ own) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        places[outside] = (left << half) | right
        outside = outside[places[outside] >= number]
    return places.astype(np.int64)


def _pieces_in_slots(number: int, sequence_tokens: int, key: int):
    """Cut documents where sequences end and give each piece its sequence's slot.

    Tokens, if wanted, are compressed for their way through the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, length = (batch.column(name).to_numpy() for name in ("place", "length"))
            first, last = place // sequence_tokens, (place + length - 1) // sequence_tokens
            row = np.repeat(np.arange(len(place)), last - first + 1)
            begins = np.cumsum(last - first + 1) - (last - first + 1)
            sequence = first[row] + np.arange(len(row)) - begins[row]
            start = np.maximum(place[row], sequence * sequence_tokens)
            end = np.minimum((place + length)[row], (sequence + 1) * sequence_tokens)
            columns = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (
                start - place[row], slots(sequence, number, key), start % sequence_tokens, end - start))]
            names = ["doc_id", "doc_token", "slot", "token", "n_tokens"]
            if "tokens" in batch.schema.names:
                texts = batch.column("tokens")
                cut = (
                    zstandard.compress(texts[int(r)].as_py()[2 * s:2 * (s + n)])
                    for r, s, n in zip(row, start - place[row], end - start)
                )
                columns.append(pa.array(cut, pa.binary()))
                names.append("tokens")
            yield pa.record_batch(columns, names=names)

    return run


def _join_pieces(sequence_tokens: int, end: bytes):
    """Put the pieces of each slot together; rows come sorted by slot and token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots_done: list[int] = []
        sequences: list[bytes] = []

        def finished(number: int) -> pa.RecordBatch:
            whole = [one + end * (sequence_tokens - len(one) // 2) for one in sequences[:number]]
            columns = [pa.array(slots_done[:number], pa.int64()), pa.array(whole, pa.binary())]
            del slots_done[:number], sequences[:number]
            return pa.record_batch(columns, names=["slot", "value"])

        for batch in batches:
            for slot, piece in zip(batch.column("slot").to_pylist(), byte_values(batch.column("tokens"))):
                if slots_done and slots_done[-1] == slot:
                    sequences[-1] += zstandard.decompress(piece)
                    continue
                if len(sequences) > SEQUENCES_AT_ONCE:
                    yield finished(SEQUENCES_AT_ONCE)
                slots_done.append(slot)
                sequences.append(zstandard.decompress(piece))
        yield finished(len(sequences))

    return run


def write_shards(
    docs: DataFrame, ranks: bytes, folder: str,
    sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = ORDER_KEY,
) -> DataFrame:
    """Write the token shards below ``folder`` and return where each document went.

    Shard ``k`` is the one file in ``shard=k``. A sequence takes ``sequence_tokens``
    16-bit tokens and a closing 0; the last one is filled up with end-of-text
    tokens. The result has a row for each piece of a document: ``doc_id``,
    ``doc_token`` (its first token's place in the document), ``slot``, ``shard``,
    ``byte_offset`` (in the shard file) and ``n_tokens``.

    Null and blank texts take an end-of-text token like any other; repeated rows
    are written repeatedly. An empty table writes no shard and gives no rows.
    """
    tokenised = store_step(tokenise(docs, ranks), "token_shards")
    parts = (
        tokenised.groupBy("part").agg(F.sum("length").alias("part_length"))
        .withColumn("part_end", F.sum("part_length").over(Window.orderBy("part")))
    )
    parts = store_step(parts, "token_shards")
    total = parts.agg(F.max("part_end")).first()[0] or 0
    number = -(-total // sequence_tokens)
    # One row for each task that tokenised, so small at any size of the corpus.
    bases = F.broadcast(parts.select("part", (F.col("part_end") - F.col("part_length")).alias("base")))
    placed = tokenised.join(bases, "part").withColumn("place", F.col("base") + F.col("start"))
    cut = _pieces_in_slots(number, sequence_tokens, key)
    kinds = "doc_id long, doc_token long, slot long, token long, n_tokens long"
    shard = F.floor(F.col("slot") / shard_sequences)

    # A shard is a range of slots, and each has a task of its own.
    shards = max(-(-number // shard_sequences), 1)
    pieces = placed.select("doc_id", "tokens", "length", "place").mapInArrow(cut, kinds + ", tokens binary")
    (
        pieces.select(shard.alias("shard"), "slot", "token", "tokens").repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("slot", "token").select("slot", "tokens")
        .mapInArrow(_join_pieces(sequence_tokens, _encoding(ranks)[1]), "slot long, value binary")
        .select(shard.alias("shard"), "slot", F.col("value").cast("string").alias("value"))
        .sortWithinPartitions("shard", "slot").select("shard", "value")
        .write.partitionBy("shard").option("lineSep", RECORD_END).text(folder)
    )
    stride = 2 * sequence_tokens + len(RECORD_END)
    return placed.select("doc_id", "length", "place").mapInArrow(cut, kinds).select(
        "doc_id", "doc_token", "slot", shard.alias("shard"),
        (F.pmod("slot", F.lit(shard_sequences)) * stride + 2 * F.col("token")).alias("byte_offset"), "n_tokens",
    )


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """Content of a vocabulary file in ``folder`` (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all documents in the shared folder, and where each document lies."""
    return write_shards(read_corpus(spark, data_dir), read_vocabulary(), run_folder(spark, "shards"))
