"""Word, term, key and date expressions on hand-built rows."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsframe.functions.dates import parse_pubdatetime
from newsframe.functions.markup import decode_entities, paragraph_text, xml_text
from newsframe.functions.porter import porter_stem
from newsframe.functions.text import (
    ENGLISH_STOP_WORDS,
    drop_stop_words,
    letter_words,
    link_key,
    naive_bayes_terms,
    term_bucket,
    title_key,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,terms", [
    ("well-known", ["wellknown"]),
    ("U.S.", ["us"]),
    ("don't", ["do", "nt"]),
    ("1,000", ["1000"]),
    ("red,blue", ["red", "blue"]),
    ("café", ["café"]),
    ("ended.Next", ["endednext"]),
    ("John's (new) car!", ["john", "s", "new", "car"]),
    ("“Quoted” ‘words’", ["quoted", "words"]),
    ("", []),
    (None, []),
])
def test_naive_bayes_terms(spark, text, terms):
    assert one(spark, naive_bayes_terms, text) == terms


@pytest.mark.parametrize("text,words", [
    ("well-known", ["well", "known"]),
    ("U.S.", ["u", "s"]),
    ("don't", ["don", "t"]),
    ("1,000", []),
    ("café", ["caf"]),
    ("ended.Next", ["ended", "next"]),
    ("<p>Bold &amp; <b>brave</b></p>", ["bold", "brave"]),
    ("İstanbul", ["stanbul"]),  # other letters are breaks before lower-casing, not after
    ("\u212aelvin NO\u00a0Break", ["elvin", "no", "break"]),
])
def test_letter_words(spark, text, words):
    assert one(spark, letter_words, text) == words


def test_letter_words_null(spark):
    assert one(spark, letter_words, None) is None


def test_stop_words_keep_order_and_repeats(spark):
    out = spark.createDataFrame([(["the", "goal", "the", "goal", "would", "nt"],)], "t array<string>")
    assert out.select(drop_stop_words(F.col("t"))).first()[0] == ["goal", "goal", "would", "nt"]
    assert len(ENGLISH_STOP_WORDS) == 127
    assert ENGLISH_STOP_WORDS[:5] == ("i", "me", "my", "myself", "we")
    assert ENGLISH_STOP_WORDS[-6:] == ("can", "will", "just", "don", "should", "now")


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("hopping", "hop"), ("relational", "relat"),
    ("happy", "happi"), ("feed", "feed"), ("agreed", "agre"), ("sky", "sky"), ("ab", "ab"),
    ("generalizations", "gener"), ("oscillators", "oscil"), ("controll", "control"),
])
def test_porter_stem(word, stem):
    assert porter_stem(word) == stem


def test_term_bucket_is_md5_prefix_mod_buckets(spark):
    for term in ["bank", "goal", "café", ""]:
        expected = int(hashlib.md5(term.encode()).hexdigest()[:8], 16) % 50000
        assert one(spark, term_bucket, term) == expected


def test_link_key_is_exact(spark):
    for link in ["https://a.example/x", "https://a.example/x#top", " https://a.example/x"]:
        expected = int(hashlib.md5(link.encode()).hexdigest()[:15], 16)
        assert one(spark, link_key, link) == expected


@pytest.mark.parametrize("name,key", [("ada_vale", "Ada vale"), ("éclair", "Éclair"), ("Oslo Bank", "Oslo Bank"), ("", "")])
def test_title_key(spark, name, key):
    assert one(spark, title_key, name) == key


@pytest.mark.parametrize("raw,expected", [
    ("Tue, 03 Mar 2026 23:47:19 GMT", datetime(2026, 3, 3, 23, 47, 19)),
    ("03 mar 2026 23:47:19 +0130", datetime(2026, 3, 3, 22, 17, 19)),
    ("  Sun, 08 Feb 2026 19:21:01 -0500 ", datetime(2026, 2, 9, 0, 21, 1)),
    ("2026-03-03T04:46:36Z", datetime(2026, 3, 3, 4, 46, 36)),
    ("2026-03-03T04:46:36+02:00", datetime(2026, 3, 3, 2, 46, 36)),
    ("2026-02-30T04:46:36Z", None),
    ("2026-03-03T04:46:36", None),
    ("Tue, 03 Mar 2026 23:47:19", None),
    ("", None),
    (None, None),
])
def test_parse_pubdatetime(spark, raw, expected):
    assert one(spark, parse_pubdatetime, raw) == expected


def test_entity_decoding(spark):
    assert one(spark, decode_entities, "A &amp; B &quot;c&quot; &copy;&nbsp;&#233;&#x2014;&bogus;") == 'A & B "c" © é—&bogus;'


def test_xml_text_unwraps_cdata_and_trims(spark):
    assert one(spark, xml_text, "  <![CDATA[<p>a &amp; b</p>]]> &amp; c ") == "<p>a &amp; b</p> & c"


@pytest.mark.parametrize("html,text", [
    ("<p>x</p><article><p>A.</p><p>B <b>c</b></p></article>", "A.B c"),
    ("<p>A</p><p>B &amp; C</p>", "AB & C"),
    ("<article><h1>T</h1></article><p>x</p>", ""),
    ("<article><p>A</p></article><article><p>B</p></article>", "A"),
    ("<p>A<p>B</p>", "AB"),
    ("<script>var s='<p>ad</p>';</script><P class=x>Up</P><!-- <p>old</p> -->", "Up"),
    ("<div><p>one</div><p>two</p>", "onetwo"),
    ("<p> &nbsp;</p>", "  "),
    ("no paragraphs", ""),
])
def test_paragraph_text(spark, html, text):
    assert one(spark, paragraph_text, html) == text
