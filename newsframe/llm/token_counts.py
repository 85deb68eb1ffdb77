"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer takes the segmentation of the text into vocabulary pieces
with the highest total score. Counting needs less than tokenising: an
Aho-Corasick automaton finds all pieces that end at a character, and dynamic
programming keeps two figures for each character, the best score up to it and
the number of pieces that gave it. Among equal scores the piece that starts first
wins, as in the tokenizer. A character that no piece covers alone may stand for
itself at a score below all others, and counts as its bytes if the vocabulary has
byte pieces, else as one unknown token for each run.

Spaces begin pieces and never stand inside or at the end of one behind other
characters, so the best segmentation of a text is that of its words, and a word
met before costs one look-up. If a vocabulary has pieces across spaces, whole
texts are segmented instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import byte_values, read_corpus, text_bytes
from newsframe.llm.token_shards import read_vocabulary

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 1 << 20
LONGEST_KNOWN = 64

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_ACROSS = re.compile(f"[^{SPACE}]{SPACE}")


def read_pieces(model: bytes) -> tuple[list[tuple[str, float]], bool]:
    """The ordinary pieces of a sentencepiece model with their scores, and whether
    it writes unknown characters as bytes."""
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    numbers = range(known.get_piece_size())
    pieces = [
        (known.id_to_piece(i), known.get_score(i)) for i in numbers
        if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i) or known.is_unused(i))
    ]
    return pieces, any(map(known.is_byte, numbers))


class PieceCounts(dict):
    """Number of tokens of each word met so far; words are segmented when first seen."""

    def __init__(self, pieces: list[tuple[str, float]], has_bytes: bool):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.has_bytes = has_bytes
        self.by_word = not any(_ACROSS.search(piece) for piece, _ in pieces)

    def segment(self, text: str) -> int:
        """Number of tokens on the best path through ``text``."""
        best, number, unknown = [0.0], [0], [False]
        found = self.automaton.iter(text)
        end, match = next(found, (len(text), None))
        for at, character in enumerate(text):
            top, count, alone = None, 0, False
            while end == at:
                length, score = match
                alone = alone or length == 1
                # Matches come longest first, so only a higher score replaces one.
                if top is None or best[at + 1 - length] + score > top:
                    top, count = best[at + 1 - length] + score, number[at + 1 - length] + 1
                end, match = next(found, (len(text), None))
            stands_alone = not alone and (top is None or best[at] + self.unknown > top)
            if stands_alone:
                size = len(character.encode()) if self.has_bytes else int(not unknown[at])
                top, count = best[at] + self.unknown, number[at] + size
            best.append(top)
            number.append(count)
            unknown.append(stands_alone)
        return number[-1]

    def __missing__(self, word: str) -> int:
        count = self.segment(word)
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Number of tokens of a text; an empty one has none."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        return sum(map(self.__getitem__, _WORDS.findall(marked))) if self.by_word else self.segment(marked)


@lru_cache(maxsize=1)
def _piece_counts(model: bytes) -> PieceCounts:
    return PieceCounts(*read_pieces(model))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document's whole text.

    ``model`` is the content of a sentencepiece file, whose pieces and scores are
    read as a unigram vocabulary. Null and empty texts have no token. Bytes that
    are not UTF-8 count as replacement characters. Repeated rows are counted one
    by one, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(model)
        for batch in batches:
            numbers = np.fromiter(
                (counts.count(text.decode("utf-8", "replace")) for text in byte_values(batch.column("text"))),
                dtype=np.int64, count=batch.num_rows,
            )
            yield pa.record_batch([batch.column("doc_id"), pa.array(numbers)], names=["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_corpus(spark, data_dir), read_vocabulary(name=VOCABULARY))
