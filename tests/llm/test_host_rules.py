"""Text counts against a plain version, and host verdicts over made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from newsframe.llm.host_rules import judge_documents, text_counts

SCHEMA = "doc_id long, text string, source string, host int, kept string"


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_equal_plain_version():
    rng = random.Random(8)
    texts = ["", " ", "a", "a a", "a a a", "a a a a", "x\n\nx\n x\nx", "é é ß ß", "#a|b <c> $%&*", "a\r\na\r\n"]
    texts += ["".join(rng.choices(["a", "b", "é", " ", "\n", "#", "\t"], k=rng.randrange(200))) for _ in range(300)]
    for text in texts:
        assert text_counts(text.encode()) == plain_counts(text), text


def test_hosts_are_judged_by_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good + f" {i}", "good", 1, "") for i in range(60)]
    rows += [(100 + i, "spam " * 60 if i % 10 else good, "bad", 1, "") for i in range(60)]
    rows += [(200, "too short", "new", 1, ""), (201, good, "new", 1, ""), (202, good, None, 1, ""), (203, None, None, 1, ""), (204, good, None, 1, "")]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(60))
    assert not any(got[100 + i].kept for i in range(60)) and not got[100].base_failed
    # One failure in two documents says little about a host.
    assert not got[200].kept and got[201].kept and got[202].kept and got[204].kept
    assert got[203].base_failed and got[203].n_words == 0


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
