"""The chain's recursions against sums over all label sequences, and the two models built on it."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from newsframe.llm import line_quality, toxicity
from newsframe.llm.crf import fit_chain, run_chain
from newsframe.llm.labels import remainder


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(9)
    lengths = np.array([3, 0, 5, 1, 5])
    emissions, weights = rng.normal(size=14) * 2, rng.normal(size=(2, 2))
    chain = run_chain(emissions, lengths, weights)
    start, pairs, expected = 0, np.zeros((2, 2)), []
    for length in lengths:
        own = emissions[start:start + length]
        start += length
        paths = list(itertools.product([0, 1], repeat=int(length)))
        value = np.array([np.exp(sum(e for e, y in zip(own, path) if y) + sum(weights[a, b] for a, b in zip(path, path[1:]))) for path in paths])
        value /= value.sum()
        expected += [sum(v for v, path in zip(value, paths) if path[t]) for t in range(length)]
        for v, path in zip(value, paths):
            for a, b in zip(path, path[1:]):
                pairs[a, b] += v
    assert np.allclose(chain.marginals(), expected)
    assert np.allclose(chain.transitions(lengths), pairs)


def test_training_comes_near_the_true_model():
    """Runs of labels seen through noise, where the best possible weights are known."""
    rng = np.random.default_rng(10)
    lengths = np.full(100, 100)
    labels = np.cumsum(rng.random((100, 100)) < 0.1, axis=1).ravel() % 2
    rows = np.column_stack([np.ones(len(labels)), labels + rng.normal(size=len(labels))])

    def accuracy(weights, transitions):
        return ((run_chain(rows @ weights, lengths, transitions).marginals() > 0.5) == labels).mean()

    found = accuracy(*fit_chain(lambda w: rows @ w, lambda rest: rest @ rows, 2, labels, lengths))
    best = accuracy(np.array([-0.5, 1.0]), np.log([[0.9, 0.1], [0.1, 0.9]]))
    alone = accuracy(np.array([-0.5, 1.0]), np.zeros((2, 2)))
    assert found > best - 0.005 and best > alone + 0.1


def made_up_documents(spark, bad):
    """Half of the texts get passages from ``bad``; insults are made up for the test."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "ba do ki lu me no".split() for b in "ra ti so pe".split()]
    docs, labels = [], []
    for i in range(400):
        label = i % 2
        lines = [" ".join(rng.choices(words, k=rng.randrange(6, 14))).capitalize() + "." for _ in range(rng.randrange(1, 7))]
        docs.append((i, "\n".join(bad(rng, line) if label else line for line in lines), "x"))
        labels.append((i, label))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, "Bara tiso.", "x")]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), labels


def held_out_accuracy(scored, labels, held_out) -> float:
    known = scored.sparkSession.createDataFrame(labels, "doc_id long, label int")
    return scored.join(known, "doc_id").where(held_out).agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]


def test_toxic_documents_and_spans(spark):
    docs, labels = made_up_documents(spark, lambda rng, line: line.replace(" ", f" zorgle{rng.choice('abcdef')} ", 1))
    model = toxicity.train_toxicity(docs, spark.createDataFrame(labels + [(5, None)], "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(docs, model).cache()
    assert scored.count() == 403
    assert held_out_accuracy(scored, labels, remainder(F.col("doc_id"), 5) == 0) > 0.97
    texts = {r.doc_id: r.text for r in docs.collect()}
    spans = [(texts[r.doc_id][s.start:s.end]) for r in scored.collect() for s in r.spans]
    assert len(spans) > 200 and all(span.startswith("zorgle") for span in spans)
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored.collect() if not r.predicted}


def test_line_quality(spark):
    docs, labels = made_up_documents(spark, lambda rng, line: line.replace(" ", "### "))
    good = [(i, 1 - label) for i, label in labels]
    model = line_quality.train_quality(docs, spark.createDataFrame(good, "doc_id long, quality int"))
    scored = line_quality.score_quality(docs, model).cache()
    assert scored.count() == 403
    assert held_out_accuracy(scored, good, remainder(F.col("doc_id"), 3) == 1) > 0.97
    assert all(0 <= r.score <= 1 and r.good_lines <= r.lines for r in scored.collect())


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none)).first().score == 0.5
    assert line_quality.score_quality(docs, line_quality.train_quality(docs, none)).first().score == 0.5
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_toxicity(docs, none)).collect() == []
    assert line_quality.score_quality(docs.limit(0), line_quality.train_quality(docs, none)).collect() == []
