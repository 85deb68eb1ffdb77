"""Document quality from good and bad lines, by a conditional random field.

Boilerplate and junk come in runs of lines, so a line is judged together with
its neighbours. Each line has a few measurements (symbols, capitals, repeated
words and the like); the field's evidence for "good" uses those of the line and
of the lines before and after it, and its transitions learn how long runs last.
Forward-backward marginals give each line's chance of being good. Weighted by
line length they make the document's good share, which a logistic regression on
the document labels turns into a score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import byte_values, read_corpus, text_bytes
from newsframe.llm.crf import fit_chain, fit_logistic, logistic, run_chain
from newsframe.llm.labels import remainder, training_documents

FOLDS = 3
HELD_OUT_FOLD = 1
TRAINING_DOCUMENTS = 5000
LINES_AT_ONCE = 1 << 16

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>!@=_{}[]\\^~"
_STOPS = b".,;:?()'\"-"
_SPACES = b" \t\n\v\f\r"
MEASURES = 10


def line_measures(line: bytes, words: list[bytes]) -> tuple[float, ...]:
    """What a line looks like, each figure mostly between 0 and 1."""
    size, number = len(line), len(words)
    characters = size - _count(line, _SPACES)
    follows = sum(map(bytes.__eq__, words, words[1:]))
    symbols = _count(line, _SYMBOLS)
    return (
        min(1.0, symbols / number),
        symbols / characters,
        _count(line, _UPPER) / characters,
        _count(line, _DIGITS) / characters,
        min(1.0, _count(line, _STOPS) / number),
        follows / number,
        1 - len(set(words)) / number,
        min(3.0, characters / number / 8),
        np.log1p(number) / 5,
        float(number < 5),
    )


def _count(line: bytes, characters: bytes) -> int:
    return len(line) - len(line.translate(None, characters))


def measured(text: bytes) -> tuple[list[tuple[float, ...]], list[int]]:
    """Measurements and word counts of the text's lines that have a word."""
    rows, sizes = [], []
    for line in text.split(b"\n"):
        if words := line.split():
            rows.append(line_measures(line, words))
            sizes.append(len(words))
    return rows, sizes


def with_neighbours(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each line's measurements, their steps, and those of the lines around it."""
    rows = np.column_stack([rows, rows[:, :7] > 0.05, rows[:, :7] > 0.3]).astype(np.float64)
    before, after = np.roll(rows, 1, axis=0), np.roll(rows, -1, axis=0)
    ends = np.cumsum(lengths)[lengths > 0]
    before[(ends - lengths[lengths > 0])] = 0
    after[ends - 1] = 0
    return np.column_stack([np.ones(len(rows)), rows, before, after])


WIDTH = 1 + 3 * (MEASURES + 14)


def document_features(chances: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length-weighted share of good lines, and the document's size."""
    ends = np.cumsum(lengths)
    good = np.concatenate([[0.0], np.cumsum(chances * sizes)])
    words = np.concatenate([[0], np.cumsum(sizes)])
    total = words[ends] - words[ends - lengths]
    share = np.where(total > 0, (good[ends] - good[ends - lengths]) / np.maximum(total, 1), 0.0)
    return np.column_stack([share, np.log1p(total) / 5, total == 0])


def train(texts: list[bytes], quality: np.ndarray) -> np.ndarray:
    """The model as one array: feature weights, transitions, document weights.

    A line starts with its document's label. Good lines inside bad documents are
    outvoted by the same kind of lines in good ones.
    """
    found = [measured(text) for text in texts]
    lengths = np.array([len(sizes) for _, sizes in found], dtype=np.int64)
    sizes = np.array([size for _, sizes in found for size in sizes], dtype=np.int64)
    rows = with_neighbours(np.array([row for rows, _ in found for row in rows]).reshape(-1, MEASURES), lengths)
    labels = np.repeat(quality, lengths)
    weights, transitions = fit_chain(lambda w: rows @ w, lambda rest: rest @ rows, rows.shape[1], labels, lengths, rounds=200, rate=0.1)
    chances = run_chain(rows @ weights, lengths, transitions).marginals()
    document = fit_logistic(document_features(chances, sizes, lengths), quality)
    return np.concatenate([weights, transitions.ravel(), document])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, folds: int = FOLDS) -> np.ndarray:
    """Fit the model on at most ``most`` labelled documents outside the held-out fold.

    Without any labelled document every text scores one half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            model = train(table.column("text").to_pylist(), table.column("label").to_numpy().astype(np.int64))
            yield pa.record_batch([pa.array([model.tolist()])], names=["model"])

    chosen = training_documents(docs, labels, "quality", remainder(F.col("doc_id"), folds) == HELD_OUT_FOLD, most)
    found = chosen.mapInArrow(run, "model array<double>").collect()
    return np.array(found[0].model) if found else np.zeros(WIDTH + 8)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score``, ``predicted``, ``good_lines``, ``lines``.

    ``score`` lies between 0 and 1, higher for better text, and ``predicted`` is 1
    from one half on; ``good_lines`` counts the lines that are more likely good,
    ``lines`` all that have a word. Only the text counts. Null and blank texts have
    no line and all score the same. Repeated rows score alike, and an empty table
    gives no rows.
    """

    def judged(ids: list[int | None], rows: list, sizes: list[int], lengths: list[int]) -> pa.RecordBatch:
        ends = np.array(lengths, dtype=np.int64)
        looks = with_neighbours(np.array(rows, dtype=np.float64).reshape(-1, MEASURES), ends)
        chances = run_chain(looks @ model[:WIDTH], ends, model[WIDTH:WIDTH + 4].reshape(2, 2)).marginals()
        score = logistic(document_features(chances, np.array(sizes, dtype=np.int64), ends), model[WIDTH + 4:])
        good = np.concatenate([[0], np.cumsum(chances >= 0.5)])
        return pa.record_batch(
            [pa.array(ids, pa.int64()), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
             pa.array(good[np.cumsum(ends)] - good[np.cumsum(ends) - ends]), pa.array(ends)],
            names=["doc_id", "score", "predicted", "good_lines", "lines"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, sizes, lengths = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_values(batch.column("text"))):
                own_rows, own_sizes = measured(text)
                ids.append(doc_id)
                rows += own_rows
                sizes += own_sizes
                lengths.append(len(own_sizes))
                if len(rows) >= LINES_AT_ONCE:
                    yield judged(ids, rows, sizes, lengths)
                    ids, rows, sizes, lengths = [], [], [], []
            if ids:
                yield judged(ids, rows, sizes, lengths)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int, good_lines long, lines long")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, by a model that never saw the held-out third."""
    docs = read_corpus(spark, data_dir)
    model = train_quality(docs, read_corpus(spark, data_dir, "labels"))
    held_out = F.coalesce(remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "good_lines", "lines")
