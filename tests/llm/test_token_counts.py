"""Token counts against the unigram tokenizer itself."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models

from newsframe.llm.token_counts import SPACE, PieceCounts, count_tokens, read_pieces
from newsframe.llm.token_shards import read_vocabulary

TEXTS = [
    "", " ", "a", "The quick brown fox", "two  spaces   three", " leads and trails ", "tab\there\nline\n\nline",
    "Ünïcödé straße ciónquequees", "日本語 and 한국어", "\U0001F600\U0001F601 smile", "x" * 3000, "don't stop!!! ### $$$ 12345 3.14",
]


def tokenizer_count(pieces: list[tuple[str, float]], text: str, has_bytes: bool) -> int:
    names = [("<unk>", 0.0), *pieces, *[(f"<0x{b:02X}>", -1e9) for b in range(256) if has_bytes]]
    lowest = min(score for _, score in pieces)
    # The tokenizer derives the unknown score from all entries; byte entries never match text.
    names = [(name, lowest if score == -1e9 else score) for name, score in names]
    known = Tokenizer(models.Unigram(names, unk_id=0, byte_fallback=has_bytes))
    return len(known.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_vocabulary(name="piece_bpe_32k.model")


def test_counts_equal_the_tokenizers(spark, model):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("aeinorst  \n.é", k=rng.randrange(1, 300))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None])], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, model).collect()}
    pieces, has_bytes = read_pieces(model)
    assert has_bytes
    assert got == {**{i: tokenizer_count(pieces, t, True) for i, t in enumerate(texts)}, len(texts): 0}


@pytest.mark.parametrize("has_bytes", [False, True])
def test_ties_and_unknown_runs(has_bytes):
    """A small vocabulary in which most segmentations have equal scores."""
    rng = random.Random(4)
    pieces = [(SPACE, -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), (SPACE + "a", -3.0), ("bb", -1.5)]
    counts = PieceCounts(pieces, has_bytes)
    for _ in range(300):
        text = "".join(rng.choices("ab cé", weights=[5, 5, 2, 1, 1], k=rng.randrange(1, 14)))
        assert counts.count(text) == tokenizer_count(pieces, text, has_bytes), text


def test_pieces_across_spaces_are_found():
    pieces = [(SPACE, -2.0), ("a", -1.0), ("b", -1.0), (f"a{SPACE}b", -1.5)]
    counts = PieceCounts(pieces, False)
    assert not counts.by_word
    assert counts.count("a b") == tokenizer_count(pieces, "a b", False) == 2
