"""Polling gaps, page histories and shared articles against plain Python, over fetches made up here."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from itertools import groupby

from newsframe.operators.entities import related_pages
from newsframe.plans.ingestion import explode_feed_items, feed_polling_gaps, page_text_history

START = datetime(2024, 5, 1)


def plain_gaps(items: list) -> set:
    feeds = defaultdict(lambda: defaultdict(set))
    for feed, snapshot, fetched_at, link in items:
        if link:
            feeds[feed][fetched_at, snapshot].add(link)
    gaps = set()
    for feed, fetches in feeds.items():
        order = sorted(fetches)
        for old, new in zip(order, order[1:]):
            if not fetches[old] & fetches[new]:
                gaps.add((feed, new[1], old[1], old[0], new[0], len(fetches[new])))
    return gaps


def test_gaps_of_stored_fetches(spark, data_root):
    for folder in ("sf0.001", "odd"):
        items = explode_feed_items(spark, f"{data_root}/{folder}").select("feed_id", "snapshot_id", "fetched_at", "link")
        assert set(map(tuple, feed_polling_gaps(spark, f"{data_root}/{folder}").collect())) == plain_gaps(map(tuple, items.collect()))


def plain_versions(fetches: list) -> set:
    pages = defaultdict(set)
    for snapshot, url, fetched_at, status, _, body in fetches:
        text = (body or "").removeprefix("<p>").removesuffix("</p>")
        if status == 200 and text:
            pages[url].add((fetched_at, snapshot, text))
    versions = set()
    for url, own in pages.items():
        runs = [(text, list(run)) for text, run in groupby(sorted(own), key=lambda fetch: fetch[2])]
        ends = [run[0][0] for _, run in runs[1:]] + [None]
        versions |= {(url, n, text, run[0][0], end, len(run)) for n, ((text, run), end) in enumerate(zip(runs, ends), 1)}
    return versions


def test_versions_of_stored_pages(spark, data_root):
    for folder in ("sf0.001", "odd"):
        pages = defaultdict(list)
        for row in page_text_history(spark, f"{data_root}/{folder}").collect():
            pages[row.url].append(row)
        assert pages
        for own in pages.values():
            own.sort(key=lambda row: row.version)
            assert [row.version for row in own] == list(range(1, len(own) + 1)) and own[-1].valid_to is None
            assert all(a.articletext != b.articletext and a.valid_to == b.valid_from for a, b in zip(own, own[1:]))


def test_pages_that_share_most_articles(spark):
    rng = random.Random(4)
    named = [(article, min(int(rng.paretovariate(0.7)), 30)) for article in range(150) for _ in range(rng.randrange(7))]
    articles = defaultdict(set)
    for article, page in named:
        articles[page].add(article)
    expected = set()
    for page, own in articles.items():
        shares = sorted((-len(own & theirs) / len(own | theirs), other, len(own & theirs)) for other, theirs in articles.items() if other != page and own & theirs)
        expected |= {(page, rank, other, both, -share) for rank, (share, other, both) in enumerate(shares[:10], 1)}
    got = related_pages(spark.createDataFrame(named, "id long, page_id long"))
    assert set(map(tuple, got.collect())) == expected and max(row[1] for row in expected) == 10
