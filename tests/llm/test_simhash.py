"""SimHash groups against a plain pairwise version, over texts made up here."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from newsframe.llm.components import connected_components
from newsframe.llm.simhash import fingerprint, fingerprint_links, link_sorted, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint int, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "é ß x y z"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 40, 600]))
        texts.append(" ".join(base))
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
    texts += texts[-3:]
    return list(enumerate(texts))


def test_groups_equal_pairwise_search(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    got = near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 3)


def test_long_text_in_pieces_and_empty_table(spark):
    text = " ".join(str(i % 977) for i in range(300_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_full_buckets_are_compared_in_chunks(spark):
    """Fingerprints a few bits apart, far more than one task may hold at once."""
    rng = np.random.default_rng(1)
    values = {0}
    while len(values) < 300:
        step = rng.choice(64, size=rng.integers(1, 4), replace=False)
        values.add(int(rng.choice(list(values))) ^ sum(1 << int(b) for b in step if b < 63))
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(v, i) for i, v in prints.items()], "bits long, id long")
    groups = connected_components(fingerprint_links(table, 3, chunk_rows=16))
    got = {r.id: r.component for r in groups.collect()}
    assert {i: got.get(i, i) for i in prints} == plain_groups(prints, 3)


def test_link_search_over_one_sorted_bucket():
    from newsframe.llm.simhash import pivots

    rng = np.random.default_rng(2)
    bits = rng.integers(0, 1 << 12, size=400, dtype=np.uint64)
    bits = bits[np.argsort(np.bitwise_count(bits ^ pivots()[0]), kind="stable")]
    root = link_sorted(np.zeros(len(bits), dtype=np.int64), bits, 1)
    groups = plain_groups({i: int(b) for i, b in enumerate(bits)}, 1)
    assert root.tolist() == [groups[i] for i in range(len(bits))]


def test_components_of_chains_cycles_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7), (None, 1), (100, 90), (90, 95), (95, 100)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(11, 61)}, 5: 3, 100: 90, 95: 90}
