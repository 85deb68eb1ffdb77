"""Operators over the article table: work queues, rules, updates and store checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsframe.functions.dates import parse_pubdatetime
from newsframe.functions.text import link_key
from newsframe.session import checkpoint

# Texts of at most this many UTF-8 bytes are too short to classify.
MIN_TEXT_BYTES = 150
# The publisher category that forces the label of the same name.
SPORTS_RULE = ("Sports", "Sports")


def pending_condition(col: str | Column, blank_is_pending: bool = True) -> Column:
    """A result column that is still to be filled: NULL, or ``''`` too by default.

    Written as ``c IS NULL OR c = ''`` so that it can be pushed to the source.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c.isNull() | (c == "")) if blank_is_pending else c.isNull()


def filter_pending(articles: DataFrame, column: str = "classifiedcategory", blank_is_pending: bool = True) -> DataFrame:
    """Rows whose ``column`` is still pending."""
    return articles.where(pending_condition(column, blank_is_pending))


def newest_first(df: DataFrame, n: int | None, ts: str = "crawleddatetime", key: str = "id") -> DataFrame:
    """The ``n`` newest rows (time descending with NULLs first, then key
    descending) with ``rank`` 1..n; all rows when ``n`` is None.

    With a limit Spark runs a top-k (``TakeOrderedAndProject``): each partition
    keeps its best ``n`` and only those reach one task.
    """
    order = [F.col(ts).desc_nulls_first(), F.col(key).desc()]
    if n is None:
        return with_global_rank(df, order)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add a 1-based rank over all rows in ``order`` without pulling them into one task.

    Rows are range-partitioned and sorted; each row's rank is its position in
    its partition plus the number of rows in earlier partitions (a table with
    one row per partition, broadcast). The partitioning is written once: were it
    computed again for the counts, it could come out differently.
    """
    ranged = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position within the partition in the lower 33 bits.
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast(kind))
        .drop("_part", "_seq", "_offset")
    )


def gate_short_articles(articles: DataFrame, min_bytes: int = MIN_TEXT_BYTES, text_col: str = "articletext") -> DataFrame:
    """Add ``text_bytes`` (UTF-8 length) and ``too_small`` (NULL or at most ``min_bytes``)."""
    nbytes = F.octet_length(text_col).cast("int")
    return articles.withColumn("text_bytes", nbytes).withColumn(
        "too_small", F.col(text_col).isNull() | (nbytes <= min_bytes)
    )


def apply_rules(scored: DataFrame, model_col: str = "model_label", rules=(SPORTS_RULE,)) -> DataFrame:
    """``classifiedcategory`` from the model label and the business rules.

    First rule wins: a publisher ``category`` equal to a rule's value forces its
    label; then too-small text gives ``toosmall``; else the model label. Expects
    ``too_small`` from ``gate_short_articles``.
    """
    result = F.when(F.col("too_small"), F.lit("toosmall")).otherwise(F.col(model_col))
    for publisher_category, label in reversed(rules):
        result = F.when(F.col("category") == publisher_category, F.lit(label)).otherwise(result)
    return scored.withColumn("classifiedcategory", result)


def category_agreement(scored: DataFrame) -> DataFrame:
    """Confusion table of ``predicted`` (label before the publisher rule) against
    ``parentcategory``, with each cell's share of its parent category."""
    predicted = F.when(F.col("too_small"), F.lit("toosmall")).otherwise(F.col("model_label"))
    cells = scored.groupBy("parentcategory", predicted.alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    per_parent = Window.partitionBy("parentcategory")
    return cells.withColumn("share", F.col("n") / F.sum("n").over(per_parent))


def normalised_category(col: str = "parentcategory") -> Column:
    """Feed category trimmed of white space and lower-cased (NULL stays NULL)."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def daily_articles_by_category(articles: DataFrame) -> DataFrame:
    """Articles stored per UTC day and feed category, and how many have a topic."""
    classified = F.col("classifiedcategory").isNotNull() & (F.col("classifiedcategory") != "")
    return articles.groupBy(
        F.to_date("crawleddatetime").alias("day"), normalised_category().alias("category")
    ).agg(F.count(F.lit(1)).alias("n_articles"), F.count_if(classified).alias("n_classified"))


def validate_article_store(articles: DataFrame) -> DataFrame:
    """One row per article and broken rule: ``id, issue, detail``.

    Duplicate links and hash collisions are found with aggregations on link and
    on hashoflink (partial aggregation keeps a hot key cheap), joined back by key.
    """
    by_link = articles.groupBy("link").agg(F.count(F.lit(1)).alias("_n_link"))
    by_hash = articles.groupBy("hashoflink").agg(
        F.count(F.lit(1)).alias("_n_hash"), F.count_distinct("link").alias("_n_hash_links")
    )
    per_link_in_hash = articles.groupBy("hashoflink", "link").agg(F.count(F.lit(1)).alias("_n_same"))
    a = (
        articles.select("id", "link", "hashoflink", "articletext", "crawled", "crawleddatetime")
        .join(by_link, "link", "left")
        .join(by_hash, "hashoflink", "left")
        .join(per_link_in_hash, ["hashoflink", "link"], "left")
    )
    blank = F.col("articletext").isNull() | F.col("articletext").rlike(r"(?U)^\s*$")
    issues = F.array(
        F.when(F.col("_n_link") > 1, F.struct(F.lit("duplicate_link").alias("issue"), (F.col("_n_link") - 1).alias("detail"))),
        F.when(
            F.col("_n_hash_links") > 1,
            F.struct(F.lit("hash_collision").alias("issue"), (F.col("_n_hash") - F.col("_n_same")).alias("detail")),
        ),
        F.when(blank, F.struct(F.lit("blank_text").alias("issue"), F.lit(0).cast("long").alias("detail"))),
        F.when(
            F.col("crawled").isNull() | ~F.col("crawled"),
            F.struct(F.lit("not_crawled").alias("issue"), F.lit(0).cast("long").alias("detail")),
        ),
        F.when(
            F.col("crawleddatetime").isNull(),
            F.struct(F.lit("no_crawl_time").alias("issue"), F.lit(0).cast("long").alias("detail")),
        ),
    )
    return (
        a.select("id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("x"))
        .select("id", "x.issue", F.col("x.detail").cast("long").alias("detail"))
    )


def article_length_quantiles(articles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body size in bytes per
    normalised feed category, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most ``1/accuracy`` of the group size.
    """
    nbytes = F.octet_length("articletext").cast("long")
    q = F.percentile_approx(nbytes, [0.5, 0.9, 0.99], accuracy)
    return (
        articles.where(F.col("articletext").isNotNull())
        .groupBy(normalised_category().alias("category"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def with_published_at(articles: DataFrame) -> DataFrame:
    """``id, raw, published_at`` parsed from ``pubdatetime``."""
    return articles.select("id", F.col("pubdatetime").alias("raw"), parse_pubdatetime(F.col("pubdatetime")).alias("published_at"))


def printed_links(printout: Column) -> Column:
    """Typed links from a printed list such as ``'<url>,Ada Vale', '<url>,Oslo'``.

    Items end at a comma and a space. One quote at either end of an item, and a ``u``
    before the opening one, are left out. What stands before an item's first comma is
    the url, the rest the entity; an item without a comma gives no link. The printed
    form never held a type. NULL and '' give NULL: such articles wait for their links.
    """
    items = F.transform(F.split(printout, ", "), lambda item: F.regexp_replace(item, r"""^u?['"]|['"]\z""", ""))
    links = F.transform(F.filter(items, lambda item: item.contains(",")), lambda item: F.struct(
        F.lit(None).cast("string").alias("type"),
        F.substring(item, F.instr(item, ",") + 1, F.length(item)).alias("entity"),
        F.substring_index(item, ",", 1).alias("url"),
    ))
    return F.when(printout != "", links)


def migrated_articles(articles: DataFrame) -> DataFrame:
    """Legacy article rows with portable link keys, typed publication times and typed links; other columns stay."""
    return articles.withColumns({
        "hashoflink": link_key(F.col("link")),
        "published_at": parse_pubdatetime(F.col("pubdatetime")),
        "links": printed_links(F.col("wikilinks")),
    })
