"""Encode texts into the tokens of a SentencePiece merge model, and decode them.

A merge model joins the two neighbouring pieces whose union ranks highest (the
leftmost of equals) until no union is a piece. The outcome is the one row of
pieces in which every neighbouring pair, merged by itself, gives that pair
again. So it can be found from left to right:

1. an Aho-Corasick search lists the longest piece at each character;
2. that piece is taken if it fits the one before it, else its next shorter prefix;
3. where no prefix fits, the position is marked as failed in a bitfield, the
   piece before it is given back and shortened. No failed position is tried again.

Texts are split first where no piece holds both neighbouring characters, as
merging never crosses such a place. Each distinct part is encoded once per task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import byte_values, read_corpus, text_bytes

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space

# Entries of each kind of result that a task gathers before it drops older ones,
# and the longest part of a text worth keeping.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64

# Bytes that aren't UTF-8 count as one replacement character each.
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class Remembered(dict):
    """Results of a function of one argument. When there are too many, those not
    asked for since the last such time are dropped."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute
        self.earlier: dict = {}

    def __missing__(self, key):
        result = self.earlier.get(key)
        if result is None:
            result = self.compute(key)
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = result
        return result


class PieceEncoder:
    """The pieces of one model and the search for a text's pieces.

    The model must be of the merge type, with byte fallback and without
    user-defined pieces.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = [i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)]
        self.bytes = [i for i in special if self.library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.ids = {self.library.id_to_piece(i): i for i in sorted(set(range(size)) - set(special))}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        # Single characters take part in merging even if they are no pieces.
        self.known = {c: c for c in "".join(self.ids)} | {piece: piece for piece in self.ids}
        self.shorter = {piece: self._shorter(piece) for piece in self.known}
        self.search = ahocorasick.Automaton()
        for piece in self.known:
            self.search.add_word(piece, piece)
        self.search.make_automaton()
        self.parts = self._part_pattern()
        self.codes = Remembered(self._piece_ids)
        self.fitting = Remembered(self._fitting_after)
        self.pairs = 0
        self.encoded = Remembered(lambda part: b"".join(map(self.codes.__getitem__, self.pieces(part))))

    def _shorter(self, piece: str) -> str:
        """The longest shorter prefix that can stand alone; '' for a single character."""
        return next((self.known[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.known), "")

    def _part_pattern(self) -> re.Pattern | None:
        """Matches the parts of a text that merging can't join. None if some piece has a
        space after another character.

        Characters that stand side by side in some piece are of one kind, directly or
        through others. A part is a run of spaces with the characters of one kind
        that follow it, or a character that is in no longer piece.
        """
        longer = [piece.lstrip(SPACE) for piece in self.ids if len(piece) > 1]
        if any(SPACE in piece for piece in longer):
            return None
        kinds: dict[str, set[str]] = {}
        for piece in longer:
            joined = set(piece).union(*(kinds.get(c, ()) for c in piece))
            kinds |= dict.fromkeys(joined, joined)
        runs = sorted({"".join(sorted(kind)) for kind in kinds.values()}, key=len, reverse=True)
        return re.compile("|".join([f"{SPACE}*[{re.escape(run)}]+" for run in runs] + [f"{SPACE}+", "."]), re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text."""
        pieces = list(text)
        while True:
            unions = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in self.scores]
            if not unions:
                return pieces
            at = -max(unions)[1]
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]

    def _fitting_after(self, before: str) -> Remembered:
        """Which pieces stay as they are when merged with the piece before them."""
        def fits(piece: str) -> bool:
            self.pairs += 1
            return self.merged(before + piece) == ([before, piece] if before else [piece])

        return Remembered(fits)

    def _longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a position, or else the character there; '' at the end."""
        if text[at:at + 1] in self.known:
            return next(self.search.iter_long(text, at))[1]
        return text[at:at + 1]

    def pieces(self, text: str) -> list[str]:
        """The text's pieces; characters outside the vocabulary stand for themselves."""
        fitting, shorter = self.fitting, self.shorter
        taken, at, before = [], 0, ""
        for last, piece in self.search.iter_long(text):  # while the longest pieces fit, one search finds them all
            if at + len(piece) != last + 1 or not fitting[before][piece]:
                break
            taken.append(piece)
            at, before = last + 1, piece
        if at == len(text):
            return taken
        failed = bytearray(len(text) // 8 + 1)
        taken.insert(0, "")
        piece = self._longest(text, at)
        while at < len(text):
            before = taken[-1]
            fits = fitting[before]
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and fits[piece]:
                    break
                piece = shorter.get(piece, "")
            if piece:
                taken.append(piece)
                at = end
                piece = self._longest(text, at)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(before)
                piece = shorter.get(taken.pop(), "")
        return taken[1:]

    def _piece_ids(self, piece: str) -> bytes:
        """The piece's id as a 32-bit integer, or the ids of its bytes outside the vocabulary."""
        return np.array([self.ids[piece]] if piece in self.ids else [self.bytes[value] for value in piece.encode()], np.int32).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as 32-bit integers."""
        if self.pairs >= REMEMBERED:
            self.fitting.clear()
            self.pairs = 0
        plain = self.library.normalize(text.decode("utf-8", "each_byte"))
        return b"".join(map(self.encoded.__getitem__, self.parts.findall(plain) if self.parts else [plain]))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """Content of a model file in ``folder`` (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text without begin or end.

    Null and empty texts have no ids, and bytes that aren't UTF-8 count as
    replacement characters. Repeated rows stay. A column that is already named
    ``token_ids`` is replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows = [encoder.encode(text) for text in byte_values(batch)]
            ends = np.cumsum([0] + [len(row) // 4 for row in rows], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return docs.withColumn("token_ids", encode(text_bytes(column)))


def decode_tokens(rows: DataFrame, model: bytes, column: str = "token_ids") -> DataFrame:
    """``rows`` with ``decoded``, the text that the ids stand for.

    Null and empty lists give ''. A column that is already named ``decoded`` is
    replaced; all others pass unchanged.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            ids, lengths = batch.flatten().to_numpy(), pc.list_value_length(batch).fill_null(0).to_numpy()
            ends = np.cumsum(lengths)
            yield pa.array([library.decode(ids[end - n:end].tolist()) for n, end in zip(lengths, ends)], pa.string())

    return rows.withColumn("decoded", decode(column))


def document_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the text they decode to."""
    model = read_model()
    docs = encode_texts(read_corpus(spark, data_dir).select("doc_id", "text"), model)
    return decode_tokens(docs.drop("text"), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
