"""Whitening against numpy on whole tables held in memory."""

import math

import numpy as np
import pytest

from newsframe.llm import whitening as wh


def plain(vectors, components):
    """``(x, n, deviations, projections, explained)`` of valid vectors, by numpy."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    fit = sorted(set(map(tuple, x)))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in fit])
    variances, basis = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    rows = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in x])
    return n, deviations, rows @ basis[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


def same_up_to_sign(got, expected):
    signs = np.sign((got * expected).sum(axis=0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-8)


def test_equals_numpy_with_odd_rows(spark, monkeypatch):
    """Nulls, missing and infinite entries, copies, another length and clashing names; many small blocks."""
    monkeypatch.setattr(wh, "BLOCK_ROWS", 16)
    monkeypatch.setattr(wh, "BLOCKS_MULTIPLIED", 2)
    rng = np.random.default_rng(1)
    good = [[float(c) for c in v] for v in rng.normal(size=(150, 5)) * [5, 4, 3, 2, 1]]
    good += [good[0]] * 90
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1e300] * 5, [1.0, 2.0]]
    rows = [(i, v, "kept", i) for i, v in enumerate(good)] + [(None, v, "odd", 0) for v in odd]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation string, index long")
    done = wh.whiten(frame, components=4)
    assert done.rows.columns == ["vec_id", "embedding", "index", "deviation", "whitened"]
    got = sorted(done.rows.collect())
    n, deviations, projected, explained = plain(good, 4)
    assert done.fitted == n == 150 and [r.vec_id for r in got] == list(range(240)) == [r["index"] for r in got]
    assert [r.deviation for r in got] == deviations
    same_up_to_sign(np.array([r.whitened for r in got]), projected)
    np.testing.assert_allclose(done.explained, explained, rtol=1e-9)
    assert done.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_no_variance_gives_no_components(spark, vectors):
    done = wh.whiten(spark.createDataFrame([(v,) for v in vectors], "embedding array<float>"))
    assert done.explained == []
    assert [(r.deviation, r.whitened) for r in done.rows.collect()] == [(0, [])] * sum(v is not None for v in vectors)


def test_stored_embeddings(spark, sf0001):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    rows = sorted(wh.whitened_embeddings(spark, sf0001).collect())
    ids = sorted(stored)
    n, deviations, projected, explained = plain([stored[i] for i in ids], 16)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in ids for c in range(1, 17)]
    assert {(r.n, r.deviation) for r in rows} == {(n, d) for d in deviations}
    same_up_to_sign(np.array([r.whitened for r in rows]).reshape(-1, 16), projected)
    assert max(r.identity_error for r in rows) < 1e-4
