"""Feed ingestion: feed documents to items, items to new article rows.

One pass takes every fetched feed document, splits it into items, drops links
already stored (before any page is used), pairs each new link with the text
of its newest usable page fetch, and stores the first occurrence of each link
that has text. Every item gets an outcome:

1. link ``''``: not saved (``no_link``);
2. link already in the store: skipped (``stored``);
3. page text empty or no usable fetch: not saved (``no_text``), at every occurrence;
4. first remaining occurrence by (fetched_at, feed_id, snapshot_id, item_pos):
   inserted; later ones skipped (``repeated``).

Links compare exactly (case, white space, fragments and query strings count).
The first occurrence per link is a ``min`` aggregation (partial aggregation
keeps a hot link cheap) joined back on the unique item key, so no window ever
holds all occurrences of one link.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.functions.markup import paragraph_text, xml_text
from newsframe.functions.text import link_key
from newsframe.sources.tables import distinct_snapshots

_ITEM = r"(?s)<item(?:\s[^>]*)?>(.*?)</item\s*>"
_ITEM_PRESENT = r"(?s)<item(?:\s[^>]*)?>"
_CDATA = r"(?s)<!\[CDATA\[.*?\]\]>"
_COMMENT = r"(?s)<!--.*?-->"
_BARE_AMP = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
_BARE_LT = r"<(?![A-Za-z_/!?])"
_START_TAG = r"(<[A-Za-z_][^>]*[^/>]>|<[A-Za-z_]>)"
_END_TAG = r"(</[A-Za-z_][^>]*>)"

ITEM_ORDER = ["fetched_at", "feed_id", "snapshot_id", "item_pos"]


def usable_feed(status: Column, body: Column) -> Column:
    """A feed fetch whose document can be read: 2xx status and a non-empty body."""
    return status.between(200, 299) & body.isNotNull() & (body != "")


def failed_fetch(status: Column, body: Column, empty_is_failed: bool = True) -> Column:
    """A fetch without a usable document."""
    bad = status.isNull() | ~status.between(200, 299) | body.isNull()
    return (bad | (body == "")) if empty_is_failed else bad


def item_is_well_formed(item: Column) -> Column:
    """Whether an item is well-formed XML by itself, namespace prefixes aside:
    no bare ``&`` or ``<``, no unterminated CDATA, and balanced tags."""
    plain = F.regexp_replace(F.regexp_replace(item, _CDATA, ""), _COMMENT, "")
    starts = F.size(F.regexp_extract_all(plain, F.lit(_START_TAG), 1))
    ends = F.size(F.regexp_extract_all(plain, F.lit(_END_TAG), 1))
    return ~plain.rlike(_BARE_AMP) & ~plain.rlike(_BARE_LT) & ~plain.contains("<![CDATA[") & (starts == ends)


def _child(item: Column, name: str) -> Column:
    """Raw content of the item's first child element matching ``name`` ('' if absent or empty)."""
    pattern = r"(?s)<(" + name + r")(?:\s[^>]*?)?(?:/>|>(.*?)</\1\s*>)"
    return F.regexp_extract(item, pattern, 2)


def item_fields(item: Column) -> dict[str, Column]:
    """Text fields of one item's XML (CDATA unwrapped, entities decoded)."""
    has_pub = item.rlike(r"<pubDate[\s/>]")
    return {
        "title": xml_text(_child(item, "title")),
        "link": xml_text(F.regexp_extract(item, r"(?s)<link>(.*?)</link\s*>", 1), trim=False),
        "description": xml_text(_child(item, "description")),
        "content": xml_text(_child(item, r"(?:[A-Za-z_][\w.-]*:)?content")),
        "category": xml_text(_child(item, "category")),
        "pubdatetime": xml_text(F.when(has_pub, _child(item, "pubDate")).otherwise(_child(item, "pubdate"))),
    }


def explode_feed_items(feed_snapshots: DataFrame, keep_well_formed: bool = False) -> DataFrame:
    """One row per ``item`` element of each usable fetched feed, in document order.

    Repeated deliveries of a snapshot count once. A malformed item keeps its
    row with link ``''``.
    """
    usable = distinct_snapshots(feed_snapshots).where(usable_feed(F.col("status"), F.col("body")))
    items = usable.select(
        "snapshot_id", "feed_id", "fetched_at",
        F.posexplode(F.regexp_extract_all("body", F.lit(_ITEM), 1)).alias("_pos", "_xml"),
    )
    fields = item_fields(F.col("_xml"))
    ok = item_is_well_formed(F.col("_xml"))
    cols = [
        "snapshot_id", "feed_id", "fetched_at", (F.col("_pos") + 1).cast("int").alias("item_pos"),
        fields["title"].alias("title"),
        F.when(ok, fields["link"]).otherwise(F.lit("")).alias("link"),
        fields["description"].alias("description"),
        fields["content"].alias("content"),
        fields["category"].alias("category"),
        fields["pubdatetime"].alias("pubdatetime"),
    ]
    if keep_well_formed:
        cols.append(ok.alias("well_formed"))
    return items.select(*cols)


def key_links(items: DataFrame) -> DataFrame:
    """Each distinct non-empty link with its 64-bit key."""
    links = items.where(F.col("link") != "").select("link").distinct()
    return links.withColumn("link_key", link_key(F.col("link")))


def attach_feed_category(items: DataFrame, registry: DataFrame) -> DataFrame:
    """Items with ``parentcategory`` from the registry row of their feed (NULL if none)."""
    reg = registry.select("feed_id", F.col("rsscategory").alias("parentcategory"))
    return items.join(reg, "feed_id", "left")


def unseen_items(items: DataFrame, stored_links: DataFrame) -> DataFrame:
    """Items with a link that is not ``''`` and not exactly a stored link."""
    return items.where(F.col("link") != "").join(stored_links.select("link"), "link", "left_anti")


def latest_page_per_url(page_snapshots: DataFrame) -> DataFrame:
    """Per url, the usable fetch (2xx, body not NULL) with the greatest
    fetched_at, then snapshot_id. Repeated copies need no removal: the max is
    the same."""
    usable = page_snapshots.where(F.col("status").between(200, 299) & F.col("body").isNotNull())
    best = F.max(F.struct("fetched_at", "snapshot_id", "body"))
    return usable.groupBy("url").agg(best.alias("_b")).select(
        "url", F.col("_b.snapshot_id").alias("snapshot_id"), F.col("_b.fetched_at").alias("fetched_at"),
        F.col("_b.body").alias("body"),
    )


def extract_article_text(pages: DataFrame, sep: str = "") -> DataFrame:
    """``snapshot_id, url, articletext`` for each distinct fetch with a body."""
    rows = distinct_snapshots(pages.where(F.col("body").isNotNull()))
    return rows.select("snapshot_id", "url", paragraph_text(F.col("body"), sep).alias("articletext"))


def unseen_links(items: DataFrame, stored_links: DataFrame) -> DataFrame:
    """``link, first`` for each link that is neither '' nor stored: ``first`` holds the
    order columns of its earliest occurrence."""
    firsts = items.where(F.col("link") != "").groupBy("link").agg(F.min(F.struct(*ITEM_ORDER)).alias("first"))
    return firsts.join(stored_links.select("link"), "link", "left_anti")


def page_texts(page_snapshots: DataFrame, links: DataFrame, sep: str = "") -> DataFrame:
    """``url, page_snapshot_id, page_fetched_at, articletext`` of the newest usable fetch
    of each wanted ``link``.

    The newest fetch is found on narrow columns, so only its body is ever
    shuffled or parsed, however often a page was fetched.
    """
    usable = page_snapshots.where(F.col("status").between(200, 299) & F.col("body").isNotNull())
    wanted = usable.select("url", "fetched_at", "snapshot_id").join(links.select(F.col("link").alias("url")), "url", "left_semi")
    newest = wanted.groupBy("url").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("newest")).select("url", "newest.*")
    texts = usable.join(newest, ["url", "fetched_at", "snapshot_id"], "left_semi").select(
        "url", F.col("snapshot_id").alias("page_snapshot_id"), F.col("fetched_at").alias("page_fetched_at"),
        paragraph_text(F.col("body"), sep).alias("articletext"),
    )
    return texts.dropDuplicates(["url"])  # a fetch delivered twice


def item_page_text(unseen: DataFrame, texts: DataFrame) -> DataFrame:
    """Each unseen item with the text of its link's page ('' without a usable fetch)."""
    joined = unseen.join(texts, unseen["link"] == texts["url"], "left")
    return joined.select(
        "snapshot_id", "item_pos", "link", "page_snapshot_id",
        F.coalesce("articletext", F.lit("")).alias("articletext"),
    )


def item_outcomes(items: DataFrame, unseen: DataFrame, texts: DataFrame) -> DataFrame:
    """Each item's ``outcome`` and ``reason``, decided on narrow columns."""
    def result(outcome: str, reason: str | None) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), F.lit(reason).cast("string").alias("reason"))

    narrow = items.select("snapshot_id", "item_pos", "feed_id", "fetched_at", "link")
    with_text = texts.where(F.length("articletext") > 0).select(F.col("url").alias("link"), F.lit(True).alias("_text"))
    links = unseen.join(with_text, "link", "left")
    # Items without a link would all meet in one task of the join.
    unlinked = narrow.where(F.col("link") == "").withColumn("_o", result("not_saved", "no_link"))
    linked = narrow.where(F.col("link") != "").join(links, "link", "left").withColumn(
        "_o",
        F.when(F.col("first").isNull(), result("skipped", "stored"))
        .when(F.col("_text").isNull(), result("not_saved", "no_text"))
        .when(F.struct(*ITEM_ORDER) == F.col("first"), result("inserted", None))
        .otherwise(result("skipped", "repeated")),
    )
    return unlinked.unionByName(linked.drop("first", "_text")).select(*narrow.columns, "_o.outcome", "_o.reason")


def new_articles(items: DataFrame, outcomes: DataFrame, texts: DataFrame, registry: DataFrame) -> DataFrame:
    """The store rows of the inserted items, without topic or links."""
    inserted = outcomes.where(F.col("outcome") == "inserted").select("snapshot_id", "item_pos")
    rows = attach_feed_category(items.join(inserted, ["snapshot_id", "item_pos"], "left_semi"), registry)
    return rows.join(texts.withColumnRenamed("url", "link"), "link").select(
        link_key(F.col("link")).alias("id"), "title", "link", "description", "content", "category", "pubdatetime",
        link_key(F.col("link")).alias("hashoflink"), "articletext", F.lit(True).alias("crawled"),
        "parentcategory", F.col("page_fetched_at").alias("crawleddatetime"),
        F.lit(None).cast("string").alias("classifiedcategory"), F.lit(None).cast("string").alias("wikilinks"),
    )


@dataclass
class IngestPass:
    """The frames of one ingestion pass."""

    items: DataFrame
    unseen: DataFrame
    outcomes: DataFrame
    inserted: DataFrame


def plan_ingest_pass(
    feed_snapshots: DataFrame,
    page_snapshots: DataFrame,
    stored_links: DataFrame,
    registry: DataFrame,
    sep: str = "",
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> IngestPass:
    """Plan one pass: item outcomes and the new article rows.

    Items, page texts and outcomes are each used more than once; ``keep`` may
    store them and return them as read back.
    """
    items = keep(explode_feed_items(feed_snapshots), "items")
    unseen = unseen_links(items, stored_links)
    texts = keep(page_texts(page_snapshots, unseen, sep), "pages")
    outcomes = keep(item_outcomes(items, unseen, texts), "outcomes")
    return IngestPass(items, unseen, outcomes, new_articles(items, outcomes, texts, registry))


def first_per_link(plan: IngestPass) -> DataFrame:
    """For each inserted link, the occurrence that supplied the row and how
    often the link occurs among all items."""
    counts = plan.items.groupBy("link").agg(F.count(F.lit(1)).alias("n_occurrences"))
    ins = plan.outcomes.where(F.col("outcome") == "inserted").select(
        "link", "snapshot_id", "item_pos", "feed_id", "fetched_at"
    )
    return ins.join(counts, "link", "left")


def ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Counters of one pass; an input without items gives one row of zeros."""
    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    o, r = F.col("outcome"), F.col("reason")
    return outcomes.agg(
        F.count(F.lit(1)).alias("items"),
        n(o == "inserted").alias("inserted"),
        n(o == "not_saved").alias("not_saved"),
        n(o == "skipped").alias("skipped"),
        n(r == "no_link").alias("no_link"),
        n(r == "no_text").alias("no_text"),
        n(r == "stored").alias("stored"),
        n(r == "repeated").alias("repeated"),
    )


def rejects(outcomes: DataFrame) -> DataFrame:
    """Every item occurrence whose link was not saved, with the reason."""
    return outcomes.where(F.col("outcome") == "not_saved").select("snapshot_id", "item_pos", "link", "reason")
