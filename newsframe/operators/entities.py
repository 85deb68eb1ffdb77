"""Named entities: dictionary tagging, mention chunking, title resolution and links.

Tagging splits text on white space and matches gazetteer phrases against
consecutive tokens whose *core* (the token with ASCII punctuation trimmed from
both ends) equals the phrase's words. Each token takes the covering match with
the most words, then the earliest start, then the alphabetically first type.

Work is keyed by document. Callers hash-partition documents by their key
once; tokens that may begin a phrase are then joined with the (broadcast)
gazetteer, and the matches are regrouped per document without another shuffle
because every step keeps that partitioning. Tagging and chunking then run
inside each document's row on arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from newsframe.functions.text import title_key
from newsframe.session import checkpoint

ENTITY_TYPES = ("PERSON", "LOCATION", "ORGANIZATION")
WIKI_URL = "https://en.wikipedia.org/?curid="
_EDGE_PUNCT = r"^\p{Punct}+|\p{Punct}+$"

MENTION = T.StructType([
    T.StructField("start_pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("entity", T.StringType()),
    T.StructField("type", T.StringType()),
])


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters (NULL text gives none)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\S+)"), 1)


def token_core(token: Column) -> Column:
    return F.regexp_replace(token, _EDGE_PUNCT, "")


def gazetteer_phrases(gazetteer: DataFrame) -> DataFrame:
    """Distinct ``(key, k, type)``: phrase words joined by single spaces, their count."""
    words = F.regexp_extract_all(F.col("phrase"), F.lit(r"(\S+)"), 1)
    return (
        gazetteer.select(F.array_join(words, " ").alias("key"), F.size(words).alias("k"), "type")
        .where(F.col("k") > 0)
        .distinct()
    )


def phrase_lengths(phrases: DataFrame) -> list[int]:
    """Distinct phrase lengths in words (a handful of values)."""
    return sorted(r[0] for r in phrases.select("k").distinct().collect())


def dictionary_matches(docs: DataFrame, key: str, tokens_col: str, phrases: DataFrame, lengths: list[int]) -> DataFrame:
    """Per document, the type of each token that a phrase covers: ``key, best`` with
    ``best`` a map position -> type.

    Of the matches covering a token, the one with most words counts, then the earliest
    start, then the first type. Only tokens that begin some phrase are joined with the
    phrases.
    """
    # The cores are a column of their own, and arrays are unnested with an outer explode:
    # Spark filters on the array under a plain one, with the column's expression put
    # inside the per-position lambda, where it is computed anew for every position.
    docs = docs.withColumn("_cores", F.transform(F.col(tokens_col), token_core))
    ahead = F.transform("_cores", lambda _, i: F.struct(i.alias("start"), F.slice("_cores", i + 1, max(lengths)).alias("words")))
    starts = docs.select(key, F.explode_outer(ahead).alias("s")).select(key, "s.start", "s.words")
    first_words = phrases.select(F.substring_index("key", " ", 1).alias("_first")).distinct()
    begun = starts.join(first_words, F.get("words", F.lit(0)) == F.col("_first"), "left_semi")
    cands = (
        begun.select(key, "start", "words", F.explode(F.array(*[F.lit(k) for k in lengths])).alias("k"))
        .where(F.size("words") >= F.col("k"))
        .select(key, "start", F.col("k").alias("_k"), F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("cand"))
    )
    matched = cands.join(phrases.select(F.col("key").alias("_phrase"), "k", "type"), (F.col("cand") == F.col("_phrase")) & (F.col("_k") == F.col("k")))
    covered = matched.select(key, "start", "k", "type", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("k") - 1)).alias("pos"))
    per_token = covered.groupBy(key, "pos").agg(F.min(F.struct((-F.col("k")).alias("neg_k"), "start", "type")).alias("b"))
    return per_token.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("pos", "b.type"))).alias("best"))


def tags_from_matches(n_tokens: Column, best: Column) -> Column:
    """Tag of every token: the type that ``dictionary_matches`` gives it, else ``O``."""
    return F.when(
        n_tokens > 0, F.transform(F.sequence(F.lit(0), n_tokens - 1), lambda i: F.coalesce(F.try_element_at(best, i), F.lit("O")))
    ).otherwise(F.array().cast("array<string>"))


def tag_documents(docs: DataFrame, key: str, tokens_col: str, gazetteer: DataFrame) -> DataFrame:
    """Add ``tags`` (one per token) to documents holding a token array.

    ``docs`` should be hash-partitioned by ``key`` so that regrouping the
    matches and joining them back need no shuffle.
    """
    phrases = gazetteer_phrases(gazetteer)
    lengths = phrase_lengths(phrases)
    if not lengths:
        return docs.withColumn("tags", F.transform(F.col(tokens_col), lambda t: F.lit("O")))
    matches = dictionary_matches(docs, key, tokens_col, phrases, lengths)
    joined = docs.join(matches, key, "left")
    return joined.withColumn("tags", tags_from_matches(F.size(tokens_col), F.col("best"))).drop("best")


def chunk_mentions(tokens_col: str = "tokens", tags_col: str = "tags", split_on_type: bool = False) -> Column:
    """Mentions as an array of (start_pos, end_pos, entity, type).

    A mention is a maximal run of non-``O`` tags (also broken where the tag
    changes when ``split_on_type``), typed by its first token; ``entity`` joins
    its tokens with single spaces.
    """
    toks, tags = F.col(tokens_col), F.col(tags_col)
    n = F.size(tags)

    def tag(i: Column) -> Column:
        return F.try_element_at(tags, i + 1)

    def breaks(i: Column, j: Column, edge: Column) -> Column:
        """Whether a mention cannot continue from token i to its neighbour j."""
        differs = (tag(j) == "O") | (tag(j) != tag(i)) if split_on_type else (tag(j) == "O")
        return F.when(edge, F.lit(True)).otherwise(differs)

    def begins(i: Column) -> Column:
        return (tag(i) != "O") & breaks(i, i - 1, i == 0)

    def ends(i: Column) -> Column:
        return (tag(i) != "O") & breaks(i, i + 1, i == n - 1)

    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(idx, begins)
    stops = F.filter(idx, ends)
    return F.transform(
        F.arrays_zip(starts.alias("s"), stops.alias("e")),
        lambda z: F.struct(
            z["s"].cast("int").alias("start_pos"),
            (z["e"] + 1).cast("int").alias("end_pos"),
            F.array_join(F.slice(toks, z["s"] + 1, z["e"] - z["s"] + 1), " ").alias("entity"),
            tag(z["s"]).alias("type"),
        ),
    )


def clean_entity(raw: Column) -> Column:
    """Delete every comma and semicolon; nothing else changes."""
    return F.translate(raw, ",;", "")


def token_pieces(text: Column) -> Column:
    """Each token with the white space before it; their lengths give offsets."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\s*\S+)"), 1)


def mention_spans(pieces: Column, mentions: Column) -> Column:
    """Half-open code-point offsets of each mention's first and last token,
    from the ``token_pieces`` of the text (pass it as a column)."""

    def prefix(k: Column) -> Column:
        return F.length(F.array_join(F.slice(pieces, 1, k), ""))

    def span(m: Column) -> Column:
        first = F.try_element_at(pieces, m["start_pos"] + 1)
        begin = prefix(m["start_pos"] + 1) - F.length(F.regexp_replace(first, r"^\s+", ""))
        return F.struct(m["start_pos"].alias("start_pos"), begin.cast("int").alias("begin"), prefix(m["end_pos"]).cast("int").alias("end"))

    return F.transform(mentions, span)


def title_table(titles: DataFrame) -> DataFrame:
    """Normalised title key with the least page id among titles sharing it."""
    return titles.groupBy(title_key(F.col("title")).alias("_key")).agg(F.min("page_id").alias("page_id"))


def _page_url(page_id: Column) -> Column:
    return F.when(page_id.isNotNull(), F.concat(F.lit(WIKI_URL), page_id.cast("string")))


def resolve_entities(mentions: DataFrame, titles: DataFrame) -> DataFrame:
    """Mention rows with ``page_id`` and ``url`` when the normalised entity is a
    normalised title, else NULL."""
    tt = title_table(titles)
    keyed = mentions.withColumn("_key", title_key(F.col("entity")))
    return keyed.join(tt, "_key", "left").drop("_key").withColumn("url", _page_url(F.col("page_id")))


def resolve_with_redirects(mentions: DataFrame, titles: DataFrame, redirects: DataFrame) -> DataFrame:
    """``resolve_entities``, with redirecting titles for names that are no page's title.

    A redirect counts only if some title has its target page; of several, the least
    target wins. ``redirected`` tells which mentions needed one.
    """
    pages = title_table(titles)
    targets = redirects.join(titles.select(F.col("page_id").alias("target_page_id")), "target_page_id", "left_semi")
    others = targets.groupBy(title_key(F.col("title")).alias("_key")).agg(F.min("target_page_id").alias("page_id"))
    lookup = pages.withColumn("_redirected", F.lit(False)).unionByName(
        others.join(pages, "_key", "left_anti").withColumn("_redirected", F.lit(True))
    )
    found = mentions.withColumn("_key", title_key(F.col("entity"))).join(lookup, "_key", "left")
    return found.withColumn("url", _page_url(F.col("page_id"))).withColumn(
        "redirected", F.coalesce("_redirected", F.lit(False))
    ).drop("_key", "_redirected")


def first_link_per_type(resolved: DataFrame, key: str = "id") -> DataFrame:
    """Per document and type, the resolving mention with the least start_pos."""
    best = F.min(F.struct("start_pos", "entity", "url"))
    return (
        resolved.where(F.col("url").isNotNull())
        .groupBy(key, "type")
        .agg(best.alias("_b"))
        .select(key, "type", "_b.start_pos", "_b.entity", "_b.url")
    )


def assemble_links(firsts: DataFrame, key: str = "id") -> DataFrame:
    """Per document, up to three links ordered PERSON, LOCATION, ORGANIZATION,
    and their string form ``url,entity`` joined by ``;``."""
    rank = F.array_position(F.array(*[F.lit(t) for t in ENTITY_TYPES]), F.col("type"))
    kept = firsts.where(rank > 0).select(
        key, F.struct(rank.alias("r"), F.struct("type", "entity", "url").alias("l")).alias("x")
    )
    grouped = kept.groupBy(key).agg(F.sort_array(F.collect_list("x")).alias("_xs"))
    return grouped.select(key, F.transform("_xs", lambda x: x["l"]).alias("links"))


def links_string(links: Column) -> Column:
    return F.array_join(F.transform(links, lambda l: F.concat(l["url"], F.lit(","), l["entity"])), ";")


def entity_buckets(mentions: Column) -> dict[str, Column]:
    """Cleaned entities of each type in text order, repeats kept."""
    def of(t: str) -> Column:
        return F.transform(F.filter(mentions, lambda m: m["type"] == t), lambda m: clean_entity(m["entity"]))

    return {"persons": of("PERSON"), "places": of("LOCATION"), "organizations": of("ORGANIZATION")}


def inline_markup(pieces: Column, tags: Column) -> Column:
    """The text behind ``pieces`` (``text_pieces``) with each run of equally tagged
    tokens inside an element named after the tag. White space stays as written;
    ``&``, ``<`` and ``>`` become references."""
    first = F.when(F.get(pieces, F.lit(0)).rlike(r"^\s"), 1).otherwise(0)

    def written(piece: Column, at: Column) -> Column:
        token = F.floor((at - first) / 2).cast("int")
        tag, before, after = (F.coalesce(F.get(tags, token + step), F.lit("O")) for step in (0, -1, 1))
        plain = F.replace(F.replace(F.replace(piece, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        opened = F.when((tag != "O") & (tag != before), F.concat(F.lit("<"), tag, F.lit(">"))).otherwise("")
        closed = F.when((tag != "O") & (tag != after), F.concat(F.lit("</"), tag, F.lit(">"))).otherwise("")
        return F.when((at - first) % 2 == 0, F.concat(opened, plain, closed)).otherwise(piece)

    return F.array_join(F.transform(pieces, written), "")


def text_pieces(text: Column) -> Column:
    """The text cut into its tokens and the white space between them, in turn."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\s+|\S+)"), 1)


def token_lines(tokens: Column, tags: Column) -> Column:
    """One line per token: the token, a tab, its tag and a line feed."""
    return F.array_join(F.zip_with(tokens, tags, lambda token, tag: F.concat(token, F.lit("\t"), tag, F.lit("\n"))), "")


def page_trends(named: DataFrame) -> DataFrame:
    """Articles per ``day`` that name each page, against the seven days before.

    ``named`` has ``id, day, page_id``, repeats included. Days on which nothing
    names a page count as days.
    """
    per_day = named.distinct().groupBy("day", "page_id").agg(F.count(F.lit(1)).alias("n_articles"))
    week = Window.partitionBy("page_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    return per_day.select(
        "day", "page_id", _page_url(F.col("page_id")).alias("url"), "n_articles",
        F.coalesce(F.sum("n_articles").over(week), F.lit(0)).alias("previous_7_days"),
    )


def related_pages(named: DataFrame, most: int = 10) -> DataFrame:
    """For each page, the ``most`` pages most closely tied to it by shared articles.

    ``named`` has ``id, page_id``, repeats included. ``share`` is the number of
    articles naming both pages (``n_articles``) over those naming at least one.
    Equal shares rank by the lesser page. Pairs are counted where articles are read,
    so what is shuffled follows the number of different pairs.
    """
    named = checkpoint(named.select("id", "page_id").distinct())
    sizes = named.groupBy("page_id").agg(F.count(F.lit(1)).alias("_size"))
    other = named.select("id", F.col("page_id").alias("related_page_id"))
    pairs = (
        named.join(other, "id").where(F.col("page_id") != F.col("related_page_id"))
        .groupBy("page_id", "related_page_id").agg(F.count(F.lit(1)).alias("n_articles"))
    )
    either = F.col("_size") + F.col("_other_size") - F.col("n_articles")
    shares = (
        pairs.join(sizes, "page_id")
        .join(sizes.select(F.col("page_id").alias("related_page_id"), F.col("_size").alias("_other_size")), "related_page_id")
        .select("page_id", "related_page_id", "n_articles", (F.col("n_articles") / either).alias("share"))
    )
    closest = Window.partitionBy("page_id").orderBy(F.col("share").desc(), "related_page_id")
    ranked = shares.withColumn("rank", F.row_number().over(closest).cast("int")).where(F.col("rank") <= most)
    return ranked.select("page_id", "rank", "related_page_id", "n_articles", "share")


def merge_layers(layers: list[Column], declared: list[list[str]], mode: str = "normal") -> Column:
    """Merge several taggers' tag arrays of one document by priority.

    Layer 1 wins; a later layer only fills tokens every earlier layer left
    ``O``. In ``normal`` mode a later layer may not assign a label that an
    earlier layer declares; ``high_recall`` allows it. Gives an array of
    (tag, layer) with the layer whose tag was kept (NULL for ``O``).
    """
    if mode not in ("normal", "high_recall"):
        raise ValueError("mode must be 'normal' or 'high_recall'")

    def kept(tag: Column, layer: int) -> Column:
        return F.struct(tag.alias("tag"), F.when(tag != "O", F.lit(layer)).alias("layer"))

    merged = F.transform(layers[0], lambda tag: kept(tag, 1))
    for layer, tags in enumerate(layers[1:], start=2):
        barred = ["O"] + sorted({label for labels in declared[: layer - 1] for label in labels if mode == "normal"})
        fills = F.transform(tags, lambda tag: F.when(~tag.isin(barred), kept(tag, layer)))
        merged = F.zip_with(merged, fills, lambda earlier, fill: F.when(earlier["tag"] == "O", F.coalesce(fill, earlier)).otherwise(earlier))
    return merged
