"""Quality rules judged for whole hosts, with rates shrunk towards the common one.

A document is counted out on its own by two base rules: too few words, or too
many of them in repeated passages. The other verdict is on its host. How often a
host's documents fail each rule says what the host publishes, but a rate over few
documents says little. So each rule's rate is drawn towards the rate of all hosts
by a beta prior fitted to the hosts themselves: where hosts differ much, their
own counts decide sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import byte_values, read_corpus, store_step, text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host goes if its shrunk failure rate under any rule exceeds this.
MAX_HOST_RATE = 0.5
# Weight of the prior, in documents, where hosts don't differ beyond chance.
MOST_PRIOR_DOCUMENTS = 10_000.0

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, the first included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), dtype=np.int64, count=len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 1 << 21:  # three word numbers would not fit 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, found = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = found[place] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= again
    return int(inside.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    data = np.frombuffer(text, dtype=np.uint8)
    characters = int(((data & 0xC0) != 0x80).sum()) - int(_SPACES[data].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), characters, int(_SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated_words(words)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_text_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the counts of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(text) for text in byte_values(batch.column("text"))], dtype=np.int64)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("host"), *map(pa.array, counts.reshape(-1, len(COUNTS)).T.copy())],
                names=["doc_id", "host", *COUNTS],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{name} long" for name in COUNTS))


def rules() -> dict[str, Column]:
    """Each rule's failure condition on the counts."""
    words = F.col("n_words")
    return {
        "short": words < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 20 * F.col("n_dup_lines") > words,
        "odd_words": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words),
    }


def host_verdicts(counted: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Verdict on every host: ``host``, ``host_rate`` (its highest shrunk failure rate), ``host_kept``.

    The prior of a rule is the beta distribution whose mean is the share of all
    documents that fail, and whose spread is what the hosts' rates vary by beyond
    chance. Only its few figures come to the driver.
    """
    names = list(rules())
    hosts = counted.groupBy("host").agg(
        F.count("*").alias("documents"), *[F.sum(rule.cast("long")).alias(name) for name, rule in rules().items()]
    )
    hosts = store_step(hosts, "host_rules")
    mean = {name: F.sum(name) / F.sum("documents") for name in names}
    found = hosts.agg(
        F.avg(1 / F.col("documents")).alias("chance"),
        *[mean[name].alias(f"{name}_mean") for name in names],
        *[F.var_pop(F.col(name) / F.col("documents")).alias(f"{name}_spread") for name in names],
    ).first()
    rates = []
    for name in names:
        share = found[f"{name}_mean"] or 0.0
        random = share * (1 - share)
        beyond = (found[f"{name}_spread"] or 0.0) - random * (found["chance"] or 0.0)
        weight = min(MOST_PRIOR_DOCUMENTS, max(1.0, random / beyond - 1)) if beyond > 0 else MOST_PRIOR_DOCUMENTS
        rates.append((F.col(name) + share * weight) / (F.col("documents") + weight))
    return hosts.select("host", F.greatest(*rates).alias("host_rate")).withColumn("host_kept", F.col("host_rate") <= max_rate)


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, the counts, ``base_failed`` (under 50 words, or over half of
    them in repeated passages), ``kept`` (passes the base rules and its host is
    kept) and ``host_rate``. Null and blank texts have no words and fail. Documents
    with a null host share one. Repeated rows are judged one by one, and an empty
    table gives no rows.
    """
    counted = store_step(with_text_counts(docs, host), "host_rules")
    verdicts = host_verdicts(counted, max_rate).withColumnRenamed("host", "judged")
    failed = rules()["short"] | rules()["repetitive"]
    return (
        counted.join(verdicts, F.col("host").eqNullSafe(F.col("judged")))
        .select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept"), "host_rate")
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdicts of all documents, their source being the host."""
    return judge_documents(read_corpus(spark, data_dir))
