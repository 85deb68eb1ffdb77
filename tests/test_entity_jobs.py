"""Mentions, links, redirects, trends and exports with expected values worked out by hand.

Names, places and texts are made up for the test.
"""

import html
import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from newsframe.operators import entities as ent
from newsframe.plans import linking as lnk
from newsframe.sources.tables import SCHEMAS, read_table

TEXTS = {
    1: "Then Ada Vale, of Oslo met Bo Rand; Acme Corp paid.",
    2: "Oslo Ada Vale met  Ada Vale\nin oslo",
    3: "nobody here",
    4: "",
}
PHRASES = [("Ada Vale", "PERSON"), ("Bo Rand", "PERSON"), ("Oslo", "LOCATION"), ("Acme Corp", "ORGANIZATION")]
URL = ent.WIKI_URL


@pytest.fixture(scope="module")
def tagged(spark):
    articles = spark.createDataFrame(list(TEXTS.items()), "id long, articletext string")
    return lnk.tag_articles(articles, spark.createDataFrame(PHRASES, SCHEMAS["gazetteer"])).persist()


@pytest.fixture(scope="module")
def mentions(tagged):
    return lnk.mention_rows(tagged).persist()


def test_mentions_are_cleaned_and_placed(tagged, mentions):
    got = sorted((r.id, r.start_pos, r.type, r.raw, r.entity) for r in mentions.collect())
    assert got == [
        (1, 1, "PERSON", "Ada Vale,", "Ada Vale"), (1, 4, "LOCATION", "Oslo", "Oslo"),
        (1, 6, "PERSON", "Bo Rand; Acme Corp", "Bo Rand Acme Corp"),
        (2, 0, "LOCATION", "Oslo Ada Vale", "Oslo Ada Vale"), (2, 4, "PERSON", "Ada Vale", "Ada Vale"),
    ]
    pieces = tagged.withColumn("pieces", ent.token_pieces(F.col("articletext")))
    spans = pieces.select("id", F.explode(ent.mention_spans(F.col("pieces"), ent.chunk_mentions())).alias("s")).select("id", "s.*")
    assert {(r.id, r.start_pos): TEXTS[r.id][r.begin:r.end] for r in spans.collect()} == {(i, at): raw for i, at, _, raw, _ in got}


def test_names_resolve_to_pages_and_the_first_of_each_type_is_linked(spark, mentions):
    titles = spark.createDataFrame([("Ada_Vale", 5), ("Ada Vale", 3), ("Oslo", 7), ("Bo Rand", 8)], SCHEMAS["wiki_titles"])
    resolved = ent.resolve_entities(mentions, titles)
    assert {(r.id, r.start_pos): r.page_id for r in resolved.collect()} == {(1, 1): 3, (1, 4): 7, (1, 6): None, (2, 0): None, (2, 4): 3}
    firsts = ent.first_link_per_type(resolved)
    assert sorted(map(tuple, firsts.collect())) == [
        (1, "LOCATION", 4, "Oslo", f"{URL}7"), (1, "PERSON", 1, "Ada Vale", f"{URL}3"), (2, "PERSON", 4, "Ada Vale", f"{URL}3"),
    ]
    links = ent.assemble_links(firsts).select("id", ent.links_string(F.col("links")))
    assert dict(map(tuple, links.collect())) == {1: f"{URL}3,Ada Vale;{URL}7,Oslo", 2: f"{URL}3,Ada Vale"}


def test_entities_are_listed_by_type(tagged):
    lists = tagged.select("id", *ent.entity_buckets(ent.chunk_mentions()).values())
    assert sorted(map(tuple, lists.collect())) == [
        (1, ["Ada Vale", "Bo Rand Acme Corp"], ["Oslo"], []), (2, ["Ada Vale"], ["Oslo Ada Vale"], []), (3, [], [], []), (4, [], [], []),
    ]


def test_redirects_only_help_names_without_a_page(spark):
    names = ["Vale", "Oslo", "vale", "Lost", "Both"]
    mentions = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "id long, entity string")
    titles = spark.createDataFrame([("Ada Vale", 3), ("Oslo", 7), ("Capital", 7), ("Other", 4)], SCHEMAS["wiki_titles"])
    redirects = spark.createDataFrame(
        [("Vale", 4), ("Vale", 3), ("Oslo", 3), ("Lost", 99), ("Both", 99), ("Both", 7)], SCHEMAS["title_redirects"])
    got = ent.resolve_with_redirects(mentions, titles, redirects).select("id", "page_id", "url", "redirected")
    assert sorted(map(tuple, got.collect())) == [
        (0, 3, f"{URL}3", True), (1, 7, f"{URL}7", False), (2, 3, f"{URL}3", True), (3, None, None, False), (4, 7, f"{URL}7", True),
    ]


def test_markup_goes_around_runs_and_keeps_white_space(spark):
    text = "  Ada  Vale Oslo\tA&B <x>\n Rome Bonn "
    row = (text, text.split(), ["PERSON", "PERSON", "LOCATION", "O", "O", "LOCATION", "LOCATION"])
    made = spark.createDataFrame([row, ("", [], []), (" \n", [], [])], "text string, tokens array<string>, tags array<string>")
    made = made.withColumn("pieces", ent.text_pieces(F.col("text")))
    got = [tuple(r) for r in made.select(ent.inline_markup(F.col("pieces"), F.col("tags")), ent.token_lines(F.col("tokens"), F.col("tags"))).collect()]
    assert got == [
        ("  <PERSON>Ada  Vale</PERSON> <LOCATION>Oslo</LOCATION>\tA&amp;B &lt;x&gt;\n <LOCATION>Rome Bonn</LOCATION> ",
         "Ada\tPERSON\nVale\tPERSON\nOslo\tLOCATION\nA&B\tO\n<x>\tO\nRome\tLOCATION\nBonn\tLOCATION\n"),
        ("", ""), (" \n", ""),
    ]


def test_exports_give_every_stored_text_back(spark, sf0001):
    texts = {r.id: r.articletext for r in read_table(spark, sf0001, "articles").collect()}
    rows = lnk.export_inline_xml_and_tsv(spark, sf0001).collect()
    assert rows and any("<PERSON>" in r.inline_xml for r in rows)
    for r in rows:
        assert html.unescape(re.sub("</?(PERSON|LOCATION|ORGANIZATION)>", "", r.inline_xml)) == texts[r.id]
        assert [line.split("\t")[0] for line in r.tsv.splitlines()] == re.findall(r"[^ \t\n\x0b\f\r]+", texts[r.id])


def test_trends_count_articles_of_the_week_before(spark):
    start = date(2026, 2, 24)
    named = [(1, 0, 5), (1, 0, 5), (2, 0, 5), (3, 7, 5), (4, 8, 5), (5, 8, 6), (6, 15, 5), (7, 20, 5)]
    frame = spark.createDataFrame([(i, start + timedelta(d), p) for i, d, p in named], "id long, day date, page_id long")
    counts = defaultdict(set)
    for i, d, page in named:
        counts[d, page].add(i)
    expected = {
        (start + timedelta(d), page): (len(ids), sum(len(counts.get((d - back, page), ())) for back in range(1, 8)))
        for (d, page), ids in list(counts.items())
    }
    got = {(r.day, r.page_id): (r.n_articles, r.previous_7_days) for r in ent.page_trends(frame).collect()}
    assert got == expected


def test_trends_and_redirects_of_stored_articles(spark, sf0001):
    trends = lnk.entity_trends(spark, sf0001).collect()
    assert trends and len({(r.day, r.page_id) for r in trends}) == len(trends)
    plain, redirected = lnk.resolve_entities(spark, sf0001).collect(), lnk.link_title_redirects(spark, sf0001).collect()
    direct = {(r.id, r.start_pos): r.page_id for r in plain}
    assert len(redirected) == len(plain) and any(r.redirected for r in redirected)
    assert all(r.redirected == (direct[r.id, r.start_pos] is None and r.page_id is not None) for r in redirected)
