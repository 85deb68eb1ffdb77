"""Operators without a SQL statement checked against plain-Python versions
on small inputs the tests build, odd rows included.

The documents, phrases and feed items below are made up for the test.
"""

from __future__ import annotations

import math
import random
import string

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from newsframe.functions.text import NUM_FEATURES
from newsframe.operators import entities as ent
from newsframe.operators import ingest as ing
from newsframe.operators import naive_bayes as nb
from newsframe.operators.terms import bucket_counts, stemmed_terms

# --- dictionary tagging and mention chunking --------------------------------

GAZETTEER = [
    ("Ada Vale", "PERSON"), ("Vale", "LOCATION"), ("Oslo", "LOCATION"), ("Acme Corp", "ORGANIZATION"),
    ("Acme", "ORGANIZATION"), ("Acme", "PERSON"), ("New Port City", "LOCATION"), ("Port", "LOCATION"),
    ("Ben", "PERSON"), ("Ben Oslo Acme", "ORGANIZATION"),
]
WORDS = ["Ada", "Vale", "Oslo", "Acme", "Corp", "New", "Port", "City", "Ben", "the", "met", "in", "and",
         "Vale,", "(Oslo)", "Acme.", "Ada's", "--", "'", "VALE", "ada", "Corp;"]


def _core(token: str) -> str:
    start, end = 0, len(token)
    while start < end and token[start] in string.punctuation:
        start += 1
    while end > start and token[end - 1] in string.punctuation:
        end -= 1
    return token[start:end]


def brute_tags(text, gazetteer):
    tokens = (text or "").split()
    cores = [_core(t) for t in tokens]
    phrases = {(tuple(p.split()), t) for p, t in gazetteer}
    matches = [
        (len(words), start, typ)
        for words, typ in phrases
        for start in range(len(tokens) - len(words) + 1)
        if tuple(cores[start:start + len(words)]) == words
    ]
    tags = []
    for i in range(len(tokens)):
        covering = [(-k, s, t) for k, s, t in matches if s <= i < s + k]
        tags.append(min(covering)[2] if covering else "O")
    return tokens, tags


def brute_mentions(tokens, tags, split_on_type=False):
    """Maximal non-O runs as (start, one past the end, text, first tag)."""
    out, i = [], 0
    while i < len(tokens):
        if tags[i] == "O":
            i += 1
            continue
        j = i
        while j + 1 < len(tokens) and tags[j + 1] != "O" and not (split_on_type and tags[j + 1] != tags[i]):
            j += 1
        out.append((i, j + 1, " ".join(tokens[i:j + 1]), tags[i]))
        i = j + 1
    return out


@pytest.fixture(scope="module")
def tagged_docs(spark):
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 25)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "   "), (1003, "Ada  Vale\tOslo\nAcme Corp"),
             (1004, "New Port City Port New Port"), (1005, "Ben Oslo Acme Corp")]
    df = spark.createDataFrame(docs, "id long, text string").withColumn("tokens", ent.whitespace_tokens(F.col("text")))
    gaz = spark.createDataFrame(GAZETTEER + [("Oslo", "LOCATION")], "phrase string, type string")
    tagged = ent.tag_documents(df.repartition(4, "id"), "id", "tokens", gaz)
    return docs, tagged


def test_tags_match_brute_force(tagged_docs):
    docs, tagged = tagged_docs
    got = {r["id"]: (list(r["tokens"]), list(r["tags"])) for r in tagged.collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        assert got[doc_id] == brute_tags(text, GAZETTEER), text


@pytest.mark.parametrize("split_on_type", [False, True])
def test_mentions_match_brute_force(tagged_docs, split_on_type):
    docs, tagged = tagged_docs
    rows = tagged.select("id", "tokens", "tags", ent.chunk_mentions(split_on_type=split_on_type).alias("m")).collect()
    for r in rows:
        want = brute_mentions(list(r["tokens"]), list(r["tags"]), split_on_type)
        got = [(m["start_pos"], m["end_pos"], m["entity"], m["type"]) for m in r["m"]]
        assert got == want


# --- Naive Bayes in table form against Spark ML --------------------------------

TRAIN = [
    (1, "sport", "The team won the match and the cup final"),
    (2, "sport", "Goals in the second half won the game"),
    (3, "sport", "A late goal decided the derby"),
    (4, "tech", "The new phone ships with a faster chip"),
    (5, "tech", "Software update fixes the battery bug"),
    (6, "politics", "Parliament passed the budget after a long vote"),
    (7, "politics", "The minister resigned before the vote"),
    (8, "tech", ""),
]
SCORE = [
    (10, "The final goal won the cup"), (11, "A chip update for the phone"), (12, "the budget vote"),
    (13, ""), (14, None), (15, "unheard-of words only"), (16, "vote vote vote goal"),
]


def _vectors(spark, docs, with_label):
    keys = ["_doc", "label"] if with_label else ["_doc"]
    counts = bucket_counts(stemmed_terms(docs, keys, F.col("_text")), keys).collect()
    per_doc = {}
    for r in counts:
        per_doc.setdefault(r["_doc"], {})[r["bucket"]] = float(r["tf"])
    return per_doc


def test_naive_bayes_equals_spark_ml(spark):
    train = spark.createDataFrame(TRAIN, "id long, label string, text string")
    model = nb.train_naive_bayes(train, "id")
    score_docs = spark.createDataFrame(SCORE, "id long, articletext string")
    got = {(r["id"], r["label"]): r["score"] for r in nb.explode_scores(nb.score_documents(model, score_docs)).collect()}

    labels = sorted({lab for _, lab, _ in TRAIN})
    keyed = train.select(F.col("id").alias("_doc"), "label", F.col("text").alias("_text"))
    vec = _vectors(spark, keyed, True)
    rows = [(SparseVector(NUM_FEATURES, vec.get(i, {})), float(labels.index(lab))) for i, lab, _ in TRAIN]
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(spark.createDataFrame(rows, ["features", "label"]))

    keyed_score = score_docs.select(F.col("id").alias("_doc"), F.col("articletext").alias("_text"))
    svec = _vectors(spark, keyed_score, False)
    test_rows = [(i, SparseVector(NUM_FEATURES, svec.get(i, {}))) for i, _ in SCORE]
    raw = {r["id"]: r["rawPrediction"].toArray() for r in ml.transform(spark.createDataFrame(test_rows, ["id", "features"])).collect()}
    for doc_id, _ in SCORE:
        for c, lab in enumerate(labels):
            assert math.isclose(got[(doc_id, lab)], raw[doc_id][c], rel_tol=1e-9, abs_tol=1e-9)

    predicted = {r["id"]: r["label"] for r in nb.predict_topics(model, score_docs).collect()}
    for doc_id, _ in SCORE:
        best = max(range(len(labels)), key=lambda c: (round(raw[doc_id][c], 9), -c))
        assert predicted[doc_id] == labels[best]


# --- one ingestion pass over hand-built fetches --------------------------------

def _feed(*items):
    return "<rss><channel>" + "".join(f"<item>{i}</item>" for i in items) + "</channel></rss>"


def test_ingest_pass_outcomes(spark):
    from datetime import datetime as dt

    def t(hour):
        return dt(2026, 3, 2, hour)

    feeds = spark.createDataFrame([
        (1, 10, "f1", t(1), 200, None, _feed(
            "<title>A</title><link>https://x.test/a</link>",
            "<title>No link</title>",
            "<title>Stored</title><link>https://x.test/old</link>",
            "<title>Bad & amp</title><link>https://x.test/bad</link>",
        )),
        (2, 20, "f2", t(0), 200, None, _feed(
            "<title>A early</title><link>https://x.test/a</link>",
            "<title>Empty page</title><link>https://x.test/empty</link>",
            "<title>No page</title><link>https://x.test/missing</link>",
        )),
        (3, 20, "f2", t(2), 503, None, "<html>unavailable</html>"),
        (4, 30, "f3", t(3), 200, None, _feed("<title>A late</title><link>https://x.test/a</link>")),
    ], "snapshot_id long, feed_id long, url string, fetched_at timestamp_ntz, status int, error string, body string")
    # snapshot 1 is delivered twice as an exact copy; it must count once
    feeds = feeds.unionByName(feeds.where(F.col("snapshot_id") == 1))
    pages = spark.createDataFrame([
        (100, "https://x.test/a", t(5), 200, None, "<article><p>Alpha</p><p>Beta</p></article>"),
        (101, "https://x.test/a", t(4), 500, None, "<p>error</p>"),
        (102, "https://x.test/empty", t(5), 200, None, "<article></article>"),
        (103, "https://x.test/missing", t(5), None, "timeout", None),
    ], "snapshot_id long, url string, fetched_at timestamp_ntz, status int, error string, body string")
    stored = spark.createDataFrame([("https://x.test/old",)], "link string")
    registry = spark.createDataFrame([(10, "f1", "news"), (20, "f2", " Tech"), (30, "f3", None)],
                                     "feed_id long, url string, rsscategory string")

    plan = ing.plan_ingest_pass(feeds, pages, stored, registry)
    got = sorted((r["snapshot_id"], r["item_pos"], r["outcome"], r["reason"]) for r in plan.outcomes.collect())
    assert got == [
        (1, 1, "skipped", "repeated"),
        (1, 2, "not_saved", "no_link"),
        (1, 3, "skipped", "stored"),
        (1, 4, "not_saved", "no_link"),
        (2, 1, "inserted", None),
        (2, 2, "not_saved", "no_text"),
        (2, 3, "not_saved", "no_text"),
        (4, 1, "skipped", "repeated"),
    ]
    rows = plan.inserted.collect()
    assert [(r["link"], r["title"], r["articletext"], r["parentcategory"]) for r in rows] == [
        ("https://x.test/a", "A early", "AlphaBeta", " Tech")
    ]
    stats = ing.ingest_stats(plan.outcomes).first().asDict()
    assert stats == {"items": 8, "inserted": 1, "not_saved": 4, "skipped": 3, "no_link": 2, "no_text": 2,
                     "stored": 1, "repeated": 2}
