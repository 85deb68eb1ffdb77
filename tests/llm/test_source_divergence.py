"""Source divergence against a plain version that counts strings in memory."""

import random
import re
from collections import Counter, defaultdict

import pytest

from newsframe.llm import source_divergence as sd


def plain(rows, min_documents, top_terms):
    """The same result from ``(text, lang, source)`` rows, by dictionaries."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.add((lang, source))
        counts[lang, source].update(words)
        seen[lang].update(set(words))
    result = set()
    for lang in {lang for lang, _ in groups}:
        kept = [w for w, n in seen[lang].items() if n >= min_documents]
        sources = [s for l, s in groups if l == lang]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + (10**9 * (count[w] + 5)) // (total + 5 * len(kept)) for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            p = by_source[s]
            pairs = [(-sum(abs(p[w] - by_source[o][w]) for w in kept), o.encode(), o) for o in sources if o != s]
            terms = [(whole[w] - p[w], w.encode(), w) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                result |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(sorted(items)[:limit], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with ties, other scripts, nulls, an empty source and repeated rows."""
    rng = random.Random(3)
    words = [a + b for a in ("Ka", "lo", "mÉ", "été", "мир", "語", "zu") for b in ("", "N", "to", "ß", "ŞI")]
    made = []
    for i in range(400):
        source = rng.choice(["a", "b", "c", None, ""])
        few = words[:12] if source == "a" else words
        text = rng.choice([" ", ", ", "1", " "]).join(rng.choice(few) for _ in range(rng.randint(0, 30)))
        made.append((text, rng.choice(["en", "de", None]), source))
    return made + made[:20] + [(None, "en", "silent"), ("", "xx", "one"), ("", "xx", "two"), ("rare", "yy", "only")]


@pytest.mark.parametrize("digest_bits", [64, 3])
@pytest.mark.parametrize("compared", [20_000, 4])
def test_equals_plain_counts(spark, rows, monkeypatch, digest_bits, compared):
    """Also with digests so short that most terms share one, and with many small deals."""
    monkeypatch.setattr(sd, "TERMS_COMPARED", compared)
    monkeypatch.setattr(sd, "DIGESTS_COPIED", compared)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, digest string")
    got = [tuple(r) for r in sd.source_divergence(docs, 12, 7, digest_bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 12, 7)


def test_no_documents_and_stored_documents(spark, sf0001):
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert sd.source_divergence(empty).collect() == []
    stored = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in sd.document_source_divergence(spark, sf0001).collect()} == plain(stored, 30, 50)
