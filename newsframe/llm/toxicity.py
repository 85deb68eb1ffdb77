"""Toxic spans by a conditional random field over words.

Labels say which documents are toxic, not which words. Word labels are derived
first: a word of a toxic document is marked if it, or a beginning it shares with
other words, occurs clearly more often in toxic documents than in clean ones.
A linear-chain conditional random field learns from these labels how much each
beginning tells and how toxic words follow each other. Its forward-backward
marginals give the toxic spans of a text; their number, density and peak give
the document's score through a logistic regression on the document labels.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import byte_values, read_corpus, text_bytes
from newsframe.llm.crf import fit_chain, fit_logistic, logistic, run_chain
from newsframe.llm.labels import remainder, training_documents

FOLDS = 5
TRAINING_DOCUMENTS = 5000
SLOTS = 1 << 18
LONGEST_BEGINNING = 8
# How many times more often a mark must occur in toxic documents, at the least.
MIN_RATIO = 3.0
KNOWN_WORDS = 1 << 20
WORDS_AT_ONCE = 1 << 21
# The weights are learned from stretches of at most this many words, which together
# are the whole texts. The recursions go word by word, so few long texts would hold up all.
STRETCH_WORDS = 256

_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def word_marks(word: bytes) -> list[int]:
    """Slots of a word's features: the word without case and edges, and its beginnings."""
    plain = _EDGES.sub("", word.decode("utf-8", "replace").lower())
    marks = {f"={plain}", *(plain[:size] for size in range(2, min(len(plain), LONGEST_BEGINNING) + 1))} if plain else {""}
    return sorted({zlib.crc32(mark.encode()) % SLOTS for mark in marks})


class WordScores(dict):
    """Emission of each word met so far; words are scored when first seen."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = score = float(self.weights[word_marks(word)].sum())
        return score


def document_features(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the score looks at: expected toxic words, their density, the surest one, the length."""
    ends = np.cumsum(lengths)
    sums = np.concatenate([[0.0], np.cumsum(chances)])
    expected = sums[ends] - sums[ends - lengths]
    peak = np.zeros(len(lengths))
    some = lengths > 0
    if some.any():
        peak[some] = np.maximum.reduceat(chances, (ends - lengths)[some])
    density = np.log1p(100 * expected / np.maximum(lengths, 1))
    return np.column_stack([np.log1p(expected), density, peak, np.log1p(lengths)])


def _word_labels(words: list[list[int]], marks: list[list[int]], toxic: np.ndarray) -> np.ndarray:
    """For each known word, whether it marks toxic documents (``words``: word numbers by document)."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    total = [1.0, 1.0]
    for numbers, label in zip(words, toxic):
        different = set(numbers)
        total[label] += len(different)
        for number in different:
            seen[label].update(marks[number])
    clear = set()
    for mark, found in seen[1].items():
        a, b = found + 0.5, seen[0][mark] + 0.5
        if math.log(a / total[1]) - math.log(b / total[0]) - 2 * math.sqrt(1 / a + 1 / b) > math.log(MIN_RATIO):
            clear.add(mark)
    return np.array([not clear.isdisjoint(own) for own in marks], dtype=np.int64)


def train(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """The model as one array: feature weights, transitions, document weights."""
    numbers: dict[bytes, int] = {}
    words = [[numbers.setdefault(word, len(numbers)) for word in text.split()] for text in texts]
    marks = [word_marks(word) for word in numbers]
    flat = np.fromiter((number for one in words for number in one), dtype=np.int64)
    lengths = np.array([len(one) for one in words], dtype=np.int64)
    labels = _word_labels(words, marks, toxic)[flat] * np.repeat(toxic, lengths)
    owner = np.repeat(np.arange(len(marks)), [len(own) for own in marks])
    slots = np.fromiter((slot for own in marks for slot in own), dtype=np.int64)

    def emit(weights: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights[slots], minlength=len(marks))[flat]

    def gather(rest: np.ndarray) -> np.ndarray:
        return np.bincount(slots, np.bincount(flat, rest, minlength=len(marks))[owner], minlength=SLOTS)

    stretches = np.array([
        min(STRETCH_WORDS, length - start) for length in lengths.tolist() for start in range(0, length, STRETCH_WORDS)
    ], dtype=np.int64)
    weights, transitions = fit_chain(emit, gather, SLOTS, labels, stretches)
    chances = run_chain(emit(weights), lengths, transitions).marginals()
    return np.concatenate([weights, transitions.ravel(), fit_logistic(document_features(chances, lengths), toxic)])


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, folds: int = FOLDS) -> bytes:
    """Fit the model on at most ``most`` labelled documents outside the held-out fold.

    Without any labelled document every text scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            model = train(table.column("text").to_pylist(), table.column("label").to_numpy().astype(np.int64))
            yield pa.record_batch([pa.array([zlib.compress(model.astype(np.float32).tobytes())])], names=["model"])

    chosen = training_documents(docs, labels, "toxic", remainder(F.col("doc_id"), folds) == 0, most)
    found = chosen.mapInArrow(run, "model binary").collect()
    return bytes(found[0].model) if found else zlib.compress(np.zeros(SLOTS + 9, dtype=np.float32).tobytes())


def toxic_spans(text: bytes, chances: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of each run of words that are more likely toxic than not."""
    spans: list[dict[str, int]] = []
    last, at, characters = -2, 0, 0
    for number, word in enumerate(re.finditer(rb"[^\x20\x09-\x0D]+", text)):
        if chances[number] < 0.5:
            continue
        start = characters + len(text[at:word.start()].decode("utf-8", "replace"))
        at, characters = word.end(), start + len(word.group().decode("utf-8", "replace"))
        if last == number - 1:
            spans[-1]["end"] = characters
        else:
            spans.append({"start": start, "end": characters})
        last = number
    return spans


def _scorer(model: bytes) -> Callable[[pa.Array], tuple[np.ndarray, list]]:
    """A function from a column of texts to their scores and toxic spans."""
    values = np.frombuffer(zlib.decompress(model), dtype=np.float32).astype(np.float64)
    known, transitions, document = WordScores(values[:SLOTS]), values[SLOTS:SLOTS + 4].reshape(2, 2), values[SLOTS + 4:]

    def judged(texts: list[bytes], emissions: list[np.ndarray]) -> tuple[np.ndarray, list]:
        lengths = np.array([len(one) for one in emissions], dtype=np.int64)
        chances = run_chain(np.concatenate(emissions), lengths, transitions).marginals()
        spans = [
            toxic_spans(text, own) if (own >= 0.5).any() else []
            for text, own in zip(texts, np.split(chances, np.cumsum(lengths)[:-1]))
        ]
        return logistic(document_features(chances, lengths), document), spans

    def score(column: pa.Array) -> tuple[np.ndarray, list]:
        scores: list[np.ndarray] = [np.empty(0)]
        spans: list = []
        texts, emissions, held = [], [], 0
        for number, text in enumerate(byte_values(column), 1):
            words = text.split()
            texts.append(text)
            emissions.append(np.fromiter((known[word] for word in words), dtype=np.float64, count=len(words)))
            held += len(words)
            if held >= WORDS_AT_ONCE or number == len(column):
                some, where = judged(texts, emissions)
                scores.append(some)
                spans += where
                texts, emissions, held = [], [], 0
        return np.concatenate(scores), spans

    return score


def score_toxicity(docs: DataFrame, model: bytes) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``score``, ``predicted``, ``spans``.

    ``score`` lies between 0 and 1, ``predicted`` is 1 from one half on, and
    ``spans`` lists start and end, in characters, of the toxic passages. Only the
    text counts. Null and blank texts score like any text without a toxic word,
    repeated rows score alike, and an empty table gives no rows.
    """
    shape = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in batches:
            scores, spans = score(batch.column("text"))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, shape)],
                names=["doc_id", "score", "predicted", "spans"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int, spans array<struct<start:int,end:int>>")


def without_toxic(docs: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts are not predicted to be toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in batches:
            scores, _ = score(batch.column(batch.num_columns - 1))
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(scores < 0.5))

    return docs.select("*", text_bytes()).mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the held-out fifth."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model)
    held_out = F.coalesce(remainder(F.col("doc_id"), FOLDS) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
