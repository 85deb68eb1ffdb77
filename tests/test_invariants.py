"""Whole-table laws of the ingestion and linking jobs, on the sf0.01 tables and
on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from newsframe.plans import ingestion, linking
from newsframe.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), request.param)
    return path


def test_ingest_pass_laws(spark, folder):
    items = ingestion.explode_feed_items(spark, folder)
    outcomes = ingestion.ingest_item_outcomes(spark, folder)
    inserted = ingestion.ingest_pass(spark, folder).collect()
    stored = {r["link"] for r in read_table(spark, folder, "articles", ["link"]).collect()}

    # every item gets exactly one outcome
    assert outcomes.count() == items.count()
    assert outcomes.groupBy("snapshot_id", "item_pos").count().where("count > 1").count() == 0
    # each new link is stored once, never one already stored, always with text
    links = [r["link"] for r in inserted]
    assert len(links) == len(set(links))
    assert not set(links) & stored
    assert all(r["articletext"] and r["link"] for r in inserted)
    assert len({r["id"] for r in inserted}) == len(inserted)
    # the inserted rows are exactly the items whose outcome is inserted
    chosen = {r["link"] for r in outcomes.where(F.col("outcome") == "inserted").select("link").collect()}
    assert chosen == set(links)


def test_link_entities_pending_laws(spark, folder):
    links = linking.link_entities_pending(spark, folder).collect()
    pending = read_table(spark, folder, "articles", ["id", "wikilinks"]).where(
        F.col("wikilinks").isNull() | (F.col("wikilinks") == "")
    )
    assert sorted(r["id"] for r in links) == sorted(r["id"] for r in pending.collect())
    order = ["PERSON", "LOCATION", "ORGANIZATION"]
    for r in links:
        types = [link["type"] for link in r["links"]]
        assert len(types) <= 3 and types == sorted(types, key=order.index) and len(set(types)) == len(types)
        assert all(link["url"].startswith("https://en.wikipedia.org/?curid=") for link in r["links"])
        assert (r["wikilinks"] == "") == (len(r["links"]) == 0)
