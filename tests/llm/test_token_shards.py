"""Token shards: an exact round trip from the files back to the texts."""

from __future__ import annotations

import glob
import random
import tempfile

import numpy as np

from newsframe.llm.token_shards import _encoding, encode, read_vocabulary, slots, write_shards

TEXTS = [
    None, "", " ", "one", "Two  spaces\n\n and <|endoftext|> as text", "Ünïcödé ñ 日本語 \U0001F600", "\0\n\0", "same", "same",
    " ".join(f"word{i % 301}" for i in range(9000)),
]


def test_permutation_is_one_to_one_and_keyed():
    for number in (1, 2, 3, 5, 64, 1000, 4097):
        every = slots(np.arange(number), number, key=7)
        assert sorted(every) == list(range(number))
        assert list(slots(np.arange(number)[::-1], number, key=7)) == list(every[::-1])
    assert list(slots(np.arange(1000), 1000, key=7)) != list(slots(np.arange(1000), 1000, key=8))


def test_shards_hold_every_document_where_the_index_says(spark):
    ranks, width, per_shard = read_vocabulary(), 16, 50
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices("a bc def ghij".split(), k=rng.randrange(60))) for _ in range(60)]
    rows = [(i if i != 3 else None, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(3)
    folder = tempfile.mkdtemp(prefix="newsframe-shards-") + "/shards"
    index = write_shards(docs, ranks, folder, sequence_tokens=width, shard_sequences=per_shard).collect()

    shards = {}
    for path in glob.glob(f"{folder}/shard=*/part-*"):
        shard = int(path.split("shard=")[1].split("/")[0])
        assert shard not in shards
        shards[shard] = open(path, "rb").read()
        tokens = np.frombuffer(shards[shard], dtype="<u2").reshape(-1, width + 1)
        assert not tokens[:, -1].any()
    number = sum(len(data) for data in shards.values()) // (2 * width + 2)
    total = sum(len(encode(t or "", ranks)) // 2 for t in texts)
    assert number == -(-total // width)
    assert all(len(shards[k]) == (2 * width + 2) * min(per_shard, number - k * per_shard) for k in shards)

    found: dict = {}
    for r in sorted(index, key=lambda r: r.doc_token):
        assert r.shard == r.slot // per_shard
        found[r.doc_id] = found.get(r.doc_id, b"") + shards[r.shard][r.byte_offset:r.byte_offset + 2 * r.n_tokens]
    for doc_id, text, _ in rows:
        assert found[doc_id] == encode(text or "", ranks)
        tokens = np.frombuffer(found[doc_id], dtype="<u2")
        assert _encoding(ranks)[0].decode(tokens[:-1].tolist()) == (text or "")


def test_empty_table_writes_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="newsframe-shards-") + "/shards"
    assert write_shards(docs, read_vocabulary(), folder).collect() == []
    assert not glob.glob(f"{folder}/shard=*")
