"""Source targets and the choice of documents, over sizes made up here."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from newsframe.llm.mixing import fit_counts, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share by weight, cut what exceeds the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and share[s] > most * sizes[s]}
        if not over:
            return share
        full |= over


def test_every_subset_sum_is_found():
    rng = random.Random(6)
    for _ in range(200):
        lengths = sorted(rng.sample(range(1, 12), k=3))
        counts = [rng.randrange(1, 4) for _ in lengths]
        sums = {sum(n * l for n, l in zip(pick, lengths)) for pick in itertools.product(*[range(c + 1) for c in counts])}
        for budget in range(sum(n * l for n, l in zip(counts, lengths)) + 3):
            taken = fit_counts(lengths, counts, budget)
            assert all(0 <= t <= c for t, c in zip(taken, counts))
            reached = sum(t * l for t, l in zip(taken, lengths))
            assert abs(reached - budget) == min(abs(s - budget) for s in sums)


def test_long_lengths_and_large_budgets():
    lengths, counts = [3, 50_000, 400_001], [10_000, 300, 20]
    total = sum(l * c for l, c in zip(lengths, counts))
    for budget in (total // 3, total - 1, total // 2):
        taken = fit_counts(lengths, counts, budget)
        assert abs(sum(l * t for l, t in zip(lengths, taken)) - budget) <= 3


@pytest.mark.parametrize("parts", [1, 5])
def test_mix_meets_targets(spark, parts):
    rng = random.Random(7)
    texts = [(source, " ".join(["w"] * rng.randrange(0, 60))) for source in ["a", "b", "ä", "Z", None, "a", "a", "a"] for _ in range(80)]
    texts += [("b", None), ("only blank", " \n "), ("tiny", "one two three")] + [texts[5]] * 40
    rows = [(i % 600, text, source, "x") for i, (source, text) in enumerate(texts)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
    assert len(got) == len(rows)
    sizes: dict = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    by_target = {(r.source_size, round(r.target, 6)) for r in got}
    assert by_target == {(sizes[s], round(targets[s], 6)) for s in sizes}
    taken: Counter = Counter()
    for r in got:
        assert r.taken == r.size * r.passes and 0 <= r.passes <= 3
        taken[r.source_size, round(r.target, 6)] += r.taken
    for (size, target), words in taken.items():
        assert abs(words - target) <= (1 if size > 100 else 2)


def test_mix_is_the_same_in_any_order(spark):
    rows = [(i, "w " * (i % 17), f"s{i % 3}", "") for i in range(500)]
    results = [
        sorted(map(tuple, mix_sources(spark.createDataFrame(order, SCHEMA).repartition(parts)).collect()))
        for order, parts in ((rows, 2), (rows[::-1], 7))
    ]
    assert results[0] == results[1]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
