"""Repeated lines against a comparison of all pairs, over texts made up here."""

from __future__ import annotations

import random

from newsframe.llm import line_dedup
from newsframe.llm.corpus import store_step
from newsframe.llm.line_dedup import repeated_lines, without_lines

SCHEMA = "doc_id long, text string, line int, words string"


def plain_repeats(docs: list) -> dict:
    lines = sorted({
        (doc_id, number, frozenset(line.encode().split()))
        for doc_id, text, *_ in docs if doc_id is not None and text is not None
        for number, line in enumerate(text.split("\n"), 1) if line.encode().split()
    }, key=lambda line: line[:2])
    found = {}
    for at, (doc_id, number, words) in enumerate(lines):
        for earlier_doc, earlier, other in lines[:at]:
            similarity = len(words & other) / len(words | other)
            if similarity >= 0.8 and (doc_id, number) not in found:
                found[doc_id, number] = (earlier_doc, earlier, round(similarity, 9))
    return found


def made_up_documents() -> list:
    rng = random.Random(13)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 9, 10, 40]))) for _ in range(120)]
    docs = []
    for i in range(120):
        own = []
        for _ in range(rng.randrange(6)):
            line = rng.choice(lines).split(" ")
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(words)
            rng.shuffle(line)
            own.append(" ".join(line))
        docs.append((i, "\n".join(own), 0, ""))
    return docs + [(500, None, 0, ""), (501, "\n \n\t\n", 0, ""), (None, lines[0], 0, ""), (502, lines[3] + "\n\n" + lines[3], 0, "")]


def test_removed_lines_equal_all_pairs(spark):
    docs = made_up_documents()
    got = repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    expected = plain_repeats(docs)
    assert len(got) == len(expected) > 100
    assert {(r.doc_id, r.line): (r.first_doc_id, r.first_line, round(r.similarity, 9)) for r in got} == expected


def test_large_groups_of_variants_keep_first_matches(spark, monkeypatch):
    """Chains of variants: many match both the first line of a group and an earlier line outside it."""
    monkeypatch.setattr(line_dedup, "CROWD", 3)
    rng = random.Random(5)
    docs = []
    for group in range(12):
        line = [f"g{group}w{i}" for i in range(10)]
        for _ in range(40):
            variant = list(line)
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(10)] = f"g{group}w{rng.randrange(14)}"
            docs.append((rng.randrange(1 << 40), " ".join(variant), 0, ""))
    got = repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {(r.doc_id, r.line): (r.first_doc_id, r.first_line, round(r.similarity, 9)) for r in got} == plain_repeats(docs)


def test_texts_and_lines_are_split_once(spark):
    lines = line_dedup._lines(spark.createDataFrame([(1, "a b\n \nc", 0, "")], SCHEMA))
    assert [tuple(row) for row in lines.collect()] == [(1, 1, ["a", "b"]), (1, 3, ["c"])]
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2


def test_words_of_lines_are_never_broadcast(spark, monkeypatch):
    """Their files can be small where the rows are not, and the driver would have to hold them."""
    plans = []

    def stored(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store_step(df, job)

    monkeypatch.setattr(line_dedup, "store_step", stored)
    repeated_lines(spark.createDataFrame(made_up_documents(), SCHEMA))
    sent = [part.splitlines()[1] for plan in plans for part in plan.split("BroadcastExchange")[1:]]
    assert sent and not [node for node in sent if "prefix" in node or "words" in node]


def test_lines_are_taken_out(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc d", 0, ""), (2, "x\na b\ny", 0, ""), (3, None, 0, "")], SCHEMA)
    kept = without_lines(docs, repeated_lines(docs))
    assert kept.schema == docs.schema
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "a b\n\nc d", 2: "x\ny", 3: None}


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
