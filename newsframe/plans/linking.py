"""Entity linking jobs over a folder of news tables.

Articles without links (``wikilinks`` NULL or '') are tagged with the
dictionary tagger, their mentions chunked and cleaned, resolved against the
encyclopedia titles, and given up to three links (a person, a place and an
organisation, each the earliest mention of its type that resolves).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsframe.operators import articles as art
from newsframe.operators import entities as ent
from newsframe.session import checkpoint, run_folder
from newsframe.sources import keyed as kf
from newsframe.sources.annotated import read_tagged_corpus as parse_tagged_files
from newsframe.sources.store import ArticleStore
from newsframe.sources.tables import read_table, table_path

LINK_BATCH = 10
TOP_ENTITIES = 50


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_titles")


def _pending(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    cols = ["id", "articletext", "wikilinks"] + (extra or [])
    return art.filter_pending(read_table(spark, data_dir, "articles", cols), "wikilinks")


def tag_articles(articles: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``id, articletext, tokens, tags`` with articles hash-partitioned by id.

    The number of partitions is given, as Spark would otherwise merge them into one for
    each core, and tokens take far more memory than the texts it goes by.
    """
    docs = articles.select("id", "articletext")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.repartition(partitions, "id").withColumn(
        "tokens", ent.whitespace_tokens(F.col("articletext"))
    )
    return ent.tag_documents(docs, "id", "tokens", gazetteer)


def mention_rows(tagged: DataFrame, split_on_type: bool = False) -> DataFrame:
    """One row per mention: ``id, start_pos, end_pos, type, raw, entity``."""
    # An outer explode, as Spark filters on the array under a plain one and computes it twice.
    m = tagged.select("id", F.explode_outer(ent.chunk_mentions(split_on_type=split_on_type)).alias("m")).where("m is not null")
    return m.select(
        "id", "m.start_pos", "m.end_pos", "m.type", F.col("m.entity").alias("raw"),
        ent.clean_entity(F.col("m.entity")).alias("entity"),
    )


def link_articles(articles: DataFrame, gazetteer: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(links, tagged)``: per article ``id, links, wikilinks`` (an empty array
    and '' when nothing resolves), and the tagged articles."""
    tagged = tag_articles(articles, gazetteer)
    return links_from_tagged(tagged, titles, articles), tagged


def links_from_tagged(tagged: DataFrame, titles: DataFrame, articles: DataFrame) -> DataFrame:
    """``id, links, wikilinks`` for each of ``articles``, whose tokens ``tagged`` holds."""
    resolved = ent.resolve_entities(mention_rows(tagged), titles)
    links = ent.assemble_links(ent.first_link_per_type(resolved))
    empty = F.array().cast("array<struct<type:string,entity:string,url:string>>")
    out = articles.select("id").join(links, "id", "left").withColumn("links", F.coalesce("links", empty))
    return out.withColumn("wikilinks", ent.links_string(F.col("links")))


def _store(spark: SparkSession, data_dir: str, job: str) -> ArticleStore:
    return ArticleStore.create(spark, table_path(data_dir, "articles"), f"{run_folder(spark, job)}/store")


def _write_links(spark: SparkSession, data_dir: str, links: DataFrame, job: str, batch: int | str) -> DataFrame:
    """Write link updates to a fresh store and return them as written."""
    store = _store(spark, data_dir, job)
    store.update_links(links, batch)
    return spark.read.parquet(f"{store.location}/links").drop("batch")


# --- stages ----------------------------------------------------------------


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each white-space token of the pending articles with its dictionary tag."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    t = tagged.select("id", F.posexplode_outer(F.arrays_zip("tokens", "tags")).alias("pos", "t")).where("pos is not null")
    return t.select("id", F.col("pos").cast("int").alias("pos"), F.col("t.tokens").alias("token"), F.col("t.tags").alias("tag"))


def chunk_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of tagged tokens as mentions, typed by their first token."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    return mention_rows(tagged).select("id", "start_pos", "end_pos", F.col("raw").alias("entity"), "type")


def chunk_mentions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions that also break where the tag changes."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    return mention_rows(tagged, split_on_type=True).select("id", "start_pos", "end_pos", F.col("raw").alias("entity"), "type")


def clean_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions with commas and semicolons removed."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    return mention_rows(tagged).select("id", "start_pos", "type", "raw", "entity")


def mention_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character span of each mention in its article's text."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    with_pieces = tagged.withColumn("_pieces", ent.token_pieces(F.col("articletext")))
    spans = with_pieces.select("id", F.explode_outer(ent.mention_spans(F.col("_pieces"), ent.chunk_mentions())).alias("s")).where("s is not null")
    return spans.select("id", "s.start_pos", "s.begin", "s.end")


def bucket_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending article, its people, places and organisations in text order."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    b = ent.entity_buckets(ent.chunk_mentions())
    return tagged.select("id", b["persons"].alias("persons"), b["places"].alias("places"), b["organizations"].alias("organizations"))


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned mentions with the encyclopedia page they name, if any."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    resolved = ent.resolve_entities(mention_rows(tagged), _titles(spark, data_dir))
    return resolved.select("id", "start_pos", "type", "entity", "page_id", "url")


def first_link_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and type, the earliest mention that resolves."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    return ent.first_link_per_type(ent.resolve_entities(mention_rows(tagged), _titles(spark, data_dir)))


# --- linking jobs ----------------------------------------------------------


def link_entities_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every pending article, store the links and the entity buckets.

    The tagged tokens feed both outputs, so they are checkpointed once (to the
    shared checkpoint folder, keeping their partitioning by id) instead of
    being tagged twice.
    """
    tagged = checkpoint(tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir)).select("id", "tokens", "tags"))
    links = links_from_tagged(tagged, _titles(spark, data_dir), tagged)
    written = _write_links(spark, data_dir, links, "link", batch=1)
    b = ent.entity_buckets(ent.chunk_mentions())
    buckets = tagged.select("id", b["persons"].alias("persons"), b["places"].alias("places"), b["organizations"].alias("organizations"))
    buckets.write.mode("overwrite").parquet(f"{run_folder(spark, 'link')}/entity_buckets")
    return written.select("id", "links", "wikilinks")


def link_backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and replace the links of every stored article."""
    every = read_table(spark, data_dir, "articles", ["id", "articletext"])
    links, _ = link_articles(every, _gazetteer(spark, data_dir), _titles(spark, data_dir))
    return _write_links(spark, data_dir, links, "link-backfill", batch=1).select("id", "links", "wikilinks")


def link_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the unlinked backlog newest first in passes of ten.

    Pass ``k`` holds the articles ranked ``10(k-1)+1 .. 10k`` in polling order;
    an article without links is stored as done, so it never blocks older ones.
    All passes are computed in one job and stored as one update batch each.
    """
    pending = _pending(spark, data_dir, ["crawleddatetime"])
    ranked = art.newest_first(pending.select("id", "crawleddatetime"), None).select(
        "id", F.ceil(F.col("rank") / LINK_BATCH).cast("int").alias("pass")
    )
    links, _ = link_articles(pending, _gazetteer(spark, data_dir), _titles(spark, data_dir))
    with_pass = links.join(ranked, "id").withColumn("batch", F.col("pass"))
    written = _write_links(spark, data_dir, with_pass.select("id", "links", "wikilinks", "batch"), "link-backlog", "batch")
    return written.join(ranked, "id").select("id", "pass", "links", "wikilinks")


# --- reports ---------------------------------------------------------------


def top_linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 linked entities found in the most articles."""
    links, _ = link_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir), _titles(spark, data_dir))
    each = links.select("id", F.explode("links").alias("l")).select("id", "l.type", "l.entity", "l.url")
    counts = each.groupBy("type", "entity", "url").agg(F.count_distinct("id").alias("n_articles"))
    order = [F.col("n_articles").desc(), F.col("type"), F.col("entity"), F.col("url")]
    top = counts.orderBy(*order).limit(TOP_ENTITIES)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "type", "entity", "url", "n_articles")


def entity_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity type: articles mentioning one, and how many got a link."""
    links, tagged = link_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir), _titles(spark, data_dir))
    mentioned = mention_rows(tagged).select("id", "type").distinct().groupBy("type").agg(F.count(F.lit(1)).alias("mentioned"))
    linked = (
        links.select("id", F.explode("links").alias("l")).select("id", "l.type").distinct()
        .groupBy("type").agg(F.count(F.lit(1)).alias("linked"))
    )
    types = spark.createDataFrame([(t,) for t in ent.ENTITY_TYPES], "type string")
    out = types.join(mentioned, "type", "left").join(linked, "type", "left")
    m = F.coalesce("mentioned", F.lit(0)).cast("long")
    l_ = F.coalesce("linked", F.lit(0)).cast("long")
    return out.select("type", m.alias("mentioned"), l_.alias("linked"), F.when(m > 0, l_ / m).alias("share"))


def unresolved_frequent_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity names in at least three articles that never resolve."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    resolved = ent.resolve_entities(mention_rows(tagged), _titles(spark, data_dir))
    agg = resolved.where(F.col("url").isNull()).groupBy("entity", "type").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("id").alias("n_articles")
    )
    return agg.where(F.col("n_articles") >= 3)


def approx_top_mentions(spark: SparkSession, data_dir: str, support: float = 0.005) -> DataFrame:
    """Entity and type pairs holding more than ``support`` of all mentions.

    Counts come from a grouped count with map-side partial aggregation, so the
    estimate carries no error; only pairs above the threshold are returned.
    """
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    pairs = mention_rows(tagged).groupBy("entity", "type").agg(F.count(F.lit(1)).alias("est_count")).cache()
    total = pairs.agg(F.sum("est_count")).first()[0] or 0
    return pairs.where(F.col("est_count") > F.lit(total * support))


def export_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending articles as slash-tagged text, written one document per article."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    text = F.array_join(F.transform(F.arrays_zip("tokens", "tags"), lambda t: F.concat(t["tokens"], F.lit("/"), t["tags"])), " ")
    docs = tagged.select("id", text.alias("text"))
    out = f"{run_folder(spark, 'annotations')}/documents"
    return kf.export_documents(docs, out)


def export_inline_xml_and_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending articles as inline XML and as token-and-tag lines, each form written under the article's id."""
    tagged = tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir))
    tagged = tagged.withColumn("pieces", ent.text_pieces(F.col("articletext")))
    both = checkpoint(tagged.select(
        "id",
        ent.inline_markup(F.col("pieces"), F.col("tags")).alias("inline_xml"),
        ent.token_lines(F.col("tokens"), F.col("tags")).alias("tsv"),
    ))
    out = run_folder(spark, "annotations")
    for form in ("inline_xml", "tsv"):
        kf.export_documents(both.select("id", F.col(form).alias("text")), f"{out}/{form}")
    return both


def link_title_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned mentions with the page they name, directly or through a redirect."""
    mentions = mention_rows(tag_articles(_pending(spark, data_dir), _gazetteer(spark, data_dir)))
    found = ent.resolve_with_redirects(mentions, _titles(spark, data_dir), read_table(spark, data_dir, "title_redirects"))
    return found.select("id", "start_pos", "type", "entity", "page_id", "url", "redirected")


def entity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per day that name each encyclopedia page, against the week before."""
    articles = read_table(spark, data_dir, "articles", ["id", "articletext", "crawleddatetime"])
    mentions = mention_rows(tag_articles(articles, _gazetteer(spark, data_dir))).select("id", "entity").distinct()
    pages = ent.resolve_entities(mentions, _titles(spark, data_dir)).where("page_id is not null").select("id", "page_id")
    return ent.page_trends(pages.join(articles.select("id", F.to_date("crawleddatetime").alias("day")), "id").select("id", "day", "page_id"))


def entities_named_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who and what is in the news together: for each encyclopedia page, the ten pages that share most articles with it."""
    articles = read_table(spark, data_dir, "articles", ["id", "articletext"])
    mentions = mention_rows(tag_articles(articles, _gazetteer(spark, data_dir))).select("id", "entity").distinct()
    return ent.related_pages(ent.resolve_entities(mentions, _titles(spark, data_dir)).where("page_id is not null"))


# --- gold annotations ------------------------------------------------------


def read_tagged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold annotated tokens from word-tab-tag and word/TAG files."""
    return parse_tagged_files(read_table(spark, data_dir, "annotated_files"))


def gold_sentences(tokens: DataFrame) -> DataFrame:
    """Token rows regrouped per (path, sentence) into ordered arrays."""
    grouped = tokens.groupBy("path", "sentence").agg(F.sort_array(F.collect_list(F.struct("pos", "token", "tag"))).alias("_t"))
    return grouped.select(
        "path", "sentence",
        F.transform("_t", lambda t: t["pos"]).alias("positions"),
        F.transform("_t", lambda t: t["token"]).alias("tokens"),
        F.transform("_t", lambda t: F.coalesce(t["tag"], F.lit("O"))).alias("gold"),
    )


def _spans(df: DataFrame, tags_col: str) -> DataFrame:
    m = df.select("path", "positions", F.explode(ent.chunk_mentions("tokens", tags_col, split_on_type=True)).alias("m"))
    return m.select(
        "path",
        F.element_at("positions", F.col("m.start_pos") + 1).alias("start"),
        F.element_at("positions", F.col("m.end_pos")).alias("end"),
        F.col("m.type").alias("type"),
    )


def score_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the dictionary tagger against gold mentions, per type and overall."""
    sentences = gold_sentences(read_tagged_corpus(spark, data_dir))
    keyed = sentences.withColumn("_doc", F.concat_ws("#", "path", F.col("sentence").cast("string")))
    keyed = keyed.repartition("_doc")
    tagged = ent.tag_documents(keyed, "_doc", "tokens", _gazetteer(spark, data_dir))
    gold = _spans(tagged, "gold").withColumn("_g", F.lit(1))
    pred = _spans(tagged, "tags").withColumn("_p", F.lit(1))
    both = gold.join(pred, ["path", "start", "end", "type"], "full")
    per_type = both.groupBy("type").agg(
        F.count_if(F.col("_g").isNotNull() & F.col("_p").isNotNull()).alias("tp"),
        F.count("_p").alias("predicted"),
        F.count("_g").alias("gold"),
    )
    overall = per_type.agg(F.lit("ALL").alias("type"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("gold").alias("gold"))
    rows = per_type.unionByName(overall)
    precision = F.try_divide(F.col("tp"), F.col("predicted"))
    recall = F.try_divide(F.col("tp"), F.col("gold"))
    return rows.select(
        "type", F.col("tp").cast("long"), F.col("predicted").cast("long"), F.col("gold").cast("long"),
        precision.alias("precision"), recall.alias("recall"),
    ).withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def layer_tags(spark: SparkSession, data_dir: str, mode: str = "normal") -> DataFrame:
    """Two dictionary taggers merged by priority over the pending articles.

    Layer 1 uses the person and place phrases and declares PERSON and
    LOCATION; layer 2 uses the whole gazetteer. Layer 2 fills only tokens layer
    1 left untagged, and in normal mode never with a label layer 1 declares.
    """
    gaz = _gazetteer(spark, data_dir)
    first = tag_articles(_pending(spark, data_dir), gaz.where(F.col("type").isin("PERSON", "LOCATION")))
    both = ent.tag_documents(first.withColumnRenamed("tags", "first_tags"), "id", "tokens", gaz)
    merged = ent.merge_layers([F.col("first_tags"), F.col("tags")], [["PERSON", "LOCATION"], list(ent.ENTITY_TYPES)], mode)
    # Merged within each article's row: a task never holds the tokens of many articles at once.
    rows = both.select("id", F.posexplode_outer(F.arrays_zip("tokens", merged.alias("merged"))).alias("pos", "t")).where("pos is not null")
    return rows.select("id", "pos", F.col("t.tokens").alias("token"), "t.merged.tag", "t.merged.layer")
