"""Leaked items against a plain containment search, over texts made up here."""

from __future__ import annotations

import random
import re

import pytest

from newsframe.llm.decontamination import find_leaks


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(12)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([5, 6, 9, 20, 45, 130])))) for i in range(40)]
    items += [(100, "Too short"), (101, None), (102, "..."), (103, items[0][1]), (None, items[1][1]), (104, "one two three four five")]
    docs = []
    for i in range(150):
        text = rng.choices(words, k=rng.choice([0, 3, 50, 3000]))
        if i % 3 == 0:
            leaked = rng.choice(items[:40])[1].split()
            for _ in range(rng.randrange(3)):  # some copies lose too much to count
                leaked[rng.randrange(len(leaked))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = [leaked[0].upper() + ",", *leaked[1:]]
        docs.append((i, "\n".join(text), 0.5))
    docs += [(200, "too, SHORT!", 0.0), (201, "this is too short", 0.0), (202, None, 0.0), (203, "", 0.0), (None, items[2][1], 0.0), (0, docs[0][1], 0.0)]
    return docs, items


def test_pairs_equal_plain_search(spark, tables):
    docs, items = tables
    expected = {}
    for item_id, item in items:
        wanted = shingles(item)
        for doc_id, text, _ in docs:
            shared = len(wanted & shingles(text))
            if item_id is not None and doc_id is not None and wanted and shared >= 0.8 * len(wanted):
                expected[doc_id, item_id] = (shared, len(wanted))
    got = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string, containment double"), spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert len(expected) > 20 and (200, 100) in expected and len(got) == len(expected)
    assert {(r.doc_id, r.item_id): (r.shared, r.item_shingles) for r in got} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert len(find_leaks(docs, items).collect()) == 1
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []
