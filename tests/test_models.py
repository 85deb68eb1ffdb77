"""Both topic models, trained on four fifths of the labelled corpus, label the
held-out fifth better than always answering the most frequent label; the
forest is the same however its training input is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsframe.operators import forest as rf
from newsframe.operators import naive_bayes as nb
from newsframe.sources.corpus import labelled_documents
from newsframe.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.1", "corpus_files", ["path", "content"])
    docs = labelled_documents(files).withColumn("_fold", F.pmod(F.xxhash64("path"), F.lit(5)))
    train = docs.where(F.col("_fold") != 0).drop("_fold").cache()
    held = docs.where(F.col("_fold") == 0).drop("_fold").cache()
    truth = {r["path"]: r["label"] for r in held.select("path", "label").collect()}
    majority = Counter(truth.values()).most_common(1)[0][1] / len(truth)
    return train, held, truth, majority


def _accuracy(predicted: dict, truth: dict) -> float:
    assert set(predicted) == set(truth)
    return sum(predicted[p] == truth[p] for p in truth) / len(truth)


def test_naive_bayes_beats_majority_on_held_out(split):
    train, held, truth, majority = split
    model = nb.train_naive_bayes(train, "path")
    predicted = {r["path"]: r["label"] for r in nb.predict_topics(model, held, "path", "text").collect()}
    assert _accuracy(predicted, truth) > majority


def test_forest_beats_majority_on_held_out_and_is_layout_independent(split):
    train, held, truth, majority = split
    cleaned_train = rf.cleaned_words(train, "path", "text")
    model = rf.train_forest(cleaned_train)
    scored = rf.predict_forest(model, rf.cleaned_words(held, "path", "text"))
    predicted = {r["path"]: r["forest_label"] for r in scored.collect()}
    assert _accuracy(predicted, truth) > majority

    shuffled = rf.cleaned_words(train.repartition(3, "label").sortWithinPartitions(F.desc("path")), "path", "text")
    again = rf.predict_forest(rf.train_forest(shuffled), rf.cleaned_words(held, "path", "text"))
    assert {r["path"]: r["forest_label"] for r in again.collect()} == predicted
