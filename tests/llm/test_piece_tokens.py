"""Piece tokens against the library that the model file belongs to."""

import random

import pytest
import sentencepiece

from newsframe.llm.piece_tokens import PieceEncoder, decode_tokens, document_piece_tokens, encode_texts, read_model

# Made up for the test: spaces in runs, characters outside the vocabulary, control
# characters, the piece marker itself, names of control pieces and very long words.
TEXTS = [
    None, "", " ", "   ", "\n", "Hello world", "  two  spaces   and tail  ", "tabs\tand\r\nlines\n\n\nend",
    "naïve café Ελλάδα Привет 你好世界 🙂🙂 ▁marked▁ text", "<s> </s> <unk> <0x0A>", "a\x00b\x07c", "1234567 0.5e-3",
    "x" * 30_000, " " * 5_000, "ab" * 20_000, "antidisestablishmentarianism" * 50, "word " * 20_000, "﻿bom  no-break 　wide",
]


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_equals_the_library_on_odd_texts(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)] + [(1, "Hello world", "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = decode_tokens(encode_texts(docs, model), model).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "")
        assert row.token_ids == ids, (row.text or "")[:50]
        assert row.decoded == library.decode(ids)


def test_equals_the_library_on_random_texts(model):
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model), random.Random(5)
    pieces = list(encoder.ids)
    for _ in range(3_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
        spaced = "".join(rng.choice("ab eirnst \n") for _ in range(rng.randint(1, 60)))
        for plain in (text, text.replace("▁", " "), spaced):
            ids = memoryview(encoder.encode(plain.encode())).cast("i").tolist()
            assert ids == library.encode(plain), repr(plain)


def test_bytes_that_are_not_text_count_singly(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    row = encode_texts(spark.sql("select cast(x'61E28262FF' as string) as text"), model).select("token_ids").first()
    assert row.token_ids == library.encode("a��b�")


def test_no_documents_and_stored_documents(spark, model, sf0001):
    assert encode_texts(spark.createDataFrame([], "text string"), model).collect() == []
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_piece_tokens(spark, sf0001).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(library.encode(v or "")) for k, v in texts.items()}
