"""Remove lines that repeat earlier ones, word for word or nearly.

Two lines match if their sets of words have a Jaccard similarity of at least
``threshold``. A line goes if any earlier line matches it, earlier meaning a
smaller ``doc_id`` or, in the same document, a smaller line number. The search is
exact and compares only lines that can match:

1. Each line's words are put in one order for the whole corpus, rarest first.
   How common a word is comes from a count over all texts in a fixed number of
   slots, so the table that every task needs has the same size for any corpus.
2. Lines with equal word sets are grouped; only the first of each goes on.
3. Two matching lines must share a word among their first few (prefix filter),
   have similar sizes (length filter) and enough words left behind the shared
   one (positional filter). Each word also turns over one of 64 bits for its line,
   and bits that differ stand for words that differ, which bounds what two lines can
   share. So do the words that their starts have in common.
4. Pairs that pass are verified on all their words, as 64-bit hashes.

Large groups of variants would still make a pair of every two. Their lines are held
against the first line of the group before anything else. A line with a match found that
way is then compared only with lines before that match, as no other can be its first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm.corpus import read_corpus, store_step

THRESHOLD = 0.8
COUNT_SLOTS = 1 << 20
# Lines with a token in common above which they are first held against one of them.
CROWD = 200
_SLOTS_AT_ONCE = 1 << 10
_HASH_BITS = 56
_LOWEST_LEVEL = 33
_OTHER_GAPS = r"[\t\x0B\f\r]"


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 1) and ``words`` of each line that has a word."""
    # Splitting at one plain character is far cheaper than at a pattern.
    plain = F.when(F.col("text").rlike(_OTHER_GAPS), F.regexp_replace("text", _OTHER_GAPS, " ")).otherwise(F.col("text"))
    # A filter on the size of an array, which a plain explode adds too, would make Spark split
    # every text or line twice.
    split = docs.select("doc_id", F.posexplode_outer(F.split(plain, "\n")).alias("at", "text")).where(F.trim("text") != "")
    words = F.array_remove(F.split("text", " "), "")
    return split.select("doc_id", (F.col("at") + 1).alias("line"), words.alias("words"))


def _hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(COUNT_SLOTS - 1)).cast("int")


def _bit(hashed: Column) -> Column:
    """One of 64 bits, by the lowest six bits of a hash."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))


def _level(number: int) -> int:
    return _LOWEST_LEVEL + int(2 * math.log2(number))


def _commonness(docs: DataFrame) -> Column:
    """For each slot a character whose code follows the logarithm of its words' count.

    The table has one byte for each slot, whatever the size of the corpus.
    """
    words = _lines(docs).select(F.explode_outer("words").alias("word"))
    counts = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).agg(F.count("*").alias("number"))
    every = docs.sparkSession.range(COUNT_SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(1).cast("long").alias("number"))
    levels = counts.union(every).groupBy("slot").agg(
        F.char(F.lit(_LOWEST_LEVEL) + F.floor(2 * F.log2(F.max("number"))).cast("int")).alias("level"))
    stretches = levels.groupBy(F.floor(F.col("slot") / _SLOTS_AT_ONCE).alias("stretch")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("slot", "level")))["level"], "").alias("levels"))
    stored = store_step(stretches, "line_dedup")
    return F.lit("".join(row.levels for row in stored.orderBy("stretch").collect()).encode())


def _prefixes(docs: DataFrame, threshold: float) -> DataFrame:
    """Each line's size, a 128-bit mark of its word set, and the start of its ordered words."""
    common = _commonness(docs)
    low = F.lit((1 << _HASH_BITS) - 1)
    rare_first = F.transform(
        _hashes("words"),
        lambda value: F.shiftleft(
            F.ascii(F.substring(common, _slot(value) + 1, F.lit(1)).cast("string")).cast("long"), _HASH_BITS).bitwiseOR(value.bitwiseAND(low)),
    )
    size = F.size("ordered")
    bits = F.aggregate(
        "ordered", F.lit(0).cast("long"), lambda found, value: found.bitwiseXOR(_bit(value)))
    return (
        _lines(docs).select("doc_id", "line", F.sort_array(F.array_distinct(rare_first)).alias("ordered"))
        .select(
            "doc_id", "line", size.alias("size"), bits.alias("bits"),
            F.xxhash64("ordered").alias("mark"), F.xxhash64(F.lit(1), "ordered").alias("mark2"),
            F.slice("ordered", F.lit(1), (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")).alias("prefix"),
        )
    )


def _tokens(lines: DataFrame) -> DataFrame:
    """A row for each word in the start of a line, without those that occur once in the corpus.

    Only lines before ``until_doc`` and ``until_line`` are compared with the line.
    """
    tokens = lines.select("doc_id", "line", "until_doc", "until_line", "size", "bits", F.posexplode("prefix").alias("place", "token"))
    return tokens.where(F.col("token") >= (_LOWEST_LEVEL + 1) << _HASH_BITS)


def _before(doc_id: str, line: str, other_doc: str, other_line: str) -> Column:
    return (F.col(doc_id) < F.col(other_doc)) | ((F.col(doc_id) == F.col(other_doc)) & (F.col(line) < F.col(other_line)))


def _can_match(threshold: float) -> Column:
    """Length, positional and bit filter on two tokens, ``a`` of the earlier line and ``b``."""
    a, b = F.col("a.size"), F.col("b.size")
    alike = (a >= b * threshold - 1e-9) & (b >= a * threshold - 1e-9)
    shared = F.least(
        a - F.col("a.place"), b - F.col("b.place"), (a + b - F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))) / 2)
    # True for every earlier line, as its own limit is earlier still. With it both sides read
    # the same columns, and one shuffle serves both.
    same_columns = _before("a.until_doc", "a.until_line", "b.doc_id", "b.line")
    return (
        alike & _before("a.doc_id", "a.line", "b.until_doc", "b.until_line")
        & (shared >= (a + b) * (threshold / (1 + threshold)) - 1e-9) & same_columns
    )


def _candidates(earlier: DataFrame, later: DataFrame, threshold: float) -> DataFrame:
    """Pairs of lines with a common token that the filters let through.

    They are stored, as the shuffled tokens take far more disk and are freed then.
    """
    pairs = (
        earlier.alias("a").join(later.alias("b"), (F.col("a.token") == F.col("b.token")) & _can_match(threshold))
        .select(
            F.col("a.doc_id").alias("earlier_doc"), F.col("a.line").alias("earlier_line"),
            F.col("b.doc_id").alias("later_doc"), F.col("b.line").alias("later_line"),
        ).distinct()
        .select(F.struct(F.col("earlier_doc").alias("doc_id"), F.col("earlier_line").alias("line")).alias("earlier"),
                F.struct(F.col("later_doc").alias("doc_id"), F.col("later_line").alias("line")).alias("later"))
    )
    return store_step(pairs, "line_dedup")


def _with_both(pairs: DataFrame, lines: DataFrame, column: str) -> DataFrame:
    """``pairs`` with a column of each of its lines, as ``a`` and ``b``.

    Files of repetitive rows are far smaller than the rows, so Spark would take large
    tables for small ones and gather them in the driver to broadcast them.
    """
    lines = lines.hint("merge")
    return (
        pairs.join(lines.select(F.col("at").alias("earlier"), F.col(column).alias("a")), "earlier")
        .join(lines.select(F.col("at").alias("later"), F.col(column).alias("b")), "later")
    )


def _enough_in_common(pairs: DataFrame, first: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose starts share enough words.

    Of the start that ends sooner in the common order, every shared word lies in the
    other start as well. So these words and those behind it bound what the lines share.
    """
    starts = first.select("at", F.struct("size", "prefix").alias("start"))
    a, b = F.col("a"), F.col("b")
    rest = F.when(F.element_at(a.prefix, -1) <= F.element_at(b.prefix, -1), a.size - F.size(a.prefix)).otherwise(b.size - F.size(b.prefix))
    shared = F.size(F.array_intersect(a.prefix, b.prefix)) + rest
    return (
        _with_both(pairs, starts, "start")
        .where(shared >= (a.size + b.size) * (threshold / (1 + threshold)) - 1e-9)
        .select("earlier", "later")
    )


def _matches(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Of each later line (``at``) the first match among its pairs, by all their words."""
    ends = pairs.select(F.explode(F.array("earlier", "later")).alias("at")).distinct()
    texts = docs.join(ends.select("at.doc_id").distinct(), "doc_id", "left_semi")
    sets = (
        _lines(texts).select(F.struct("doc_id", "line").alias("at"), F.array_distinct(_hashes("words")).alias("words"))
        .join(ends, "at", "left_semi")
    )
    sets = store_step(sets, "line_dedup")
    shared = F.size(F.array_intersect("a", "b"))
    similarity = shared / (F.size("a") + F.size("b") - shared)
    near = (
        _with_both(pairs, sets, "words")
        .select("earlier", "later", similarity.alias("similarity")).where(F.col("similarity") >= threshold - 1e-9)
        .groupBy(F.col("later").alias("at")).agg(F.min(F.struct("earlier", "similarity")).alias("match"))
    )
    return store_step(near, "line_dedup")


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Lines to remove, each with an earlier line that it matches.

    Returns ``doc_id``, ``line`` (from 1), ``first_doc_id``, ``first_line`` and
    ``similarity``. Lines without a word are never removed, and so are null texts
    and rows with a null id. Rows that repeat an id are one document to this
    operator: their lines with equal numbers and words count once. An empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    lines = store_step(_prefixes(docs, threshold), "line_dedup")
    at = F.struct("doc_id", "line")
    first = store_step(lines.groupBy("mark", "mark2").agg(
        F.min(at).alias("at"), *[F.first(name).alias(name) for name in ("size", "bits", "prefix")]), "line_dedup")

    # Many lines with a token in common are mostly variants of one line. Each is held
    # against the first of them, and after that only lines before the match found that
    # way can change the result.
    own = first.select("at.*", "size", "bits", "prefix")
    tokens = _tokens(own.withColumns({"until_doc": F.col("doc_id"), "until_line": F.col("line")}))
    frequent = tokens.where(F.col("token") >= _level(CROWD) << _HASH_BITS)
    crowded = frequent.groupBy("token").agg(F.count("*").alias("lines")).where(F.col("lines") > CROWD)
    crowd = frequent.join(store_step(crowded.select("token"), "line_dedup"), "token")
    leaders = crowd.groupBy("token").agg(
        F.min(F.struct("doc_id", "line", "until_doc", "until_line", "size", "bits", "place")).alias("first")).select("token", "first.*")
    settled = _matches(docs, _candidates(leaders, crowd, threshold), threshold)
    limits = settled.select("at.*", F.col("match.earlier.doc_id").alias("until_doc"), F.col("match.earlier.line").alias("until_line"))
    tokens = _tokens(own.join(limits, ["doc_id", "line"], "left").withColumns(
        {"until_doc": F.coalesce("until_doc", "doc_id"), "until_line": F.coalesce("until_line", "line")}))
    pairs = store_step(_enough_in_common(_candidates(tokens, tokens, threshold), first, threshold), "line_dedup")
    near = settled.union(_matches(docs, pairs, threshold)).groupBy("at").agg(F.min("match").alias("match"))

    # What holds for the first line with a word set holds for all others with it.
    matched = first.select("mark", "mark2", "at").join(near, "at", "left")
    best = F.coalesce("match", F.struct(F.col("at").alias("earlier"), F.lit(1.0).alias("similarity")))
    return (
        lines.select("doc_id", "line", "mark", "mark2")
        .join(matched.select("mark", "mark2", best.alias("best")).hint("merge"), ["mark", "mark2"])
        .where(at != F.col("best.earlier")).distinct()
        .select(
            "doc_id", "line", F.col("best.earlier.doc_id").alias("first_doc_id"),
            F.col("best.earlier.line").alias("first_line"), "best.similarity",
        )
    )


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the lines named by ``removed`` (``doc_id``, ``line``) taken out of their texts."""
    gone = removed.groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_gone", at + 1))
    return (
        docs.join(gone, "doc_id", "left")
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(docs.columns)
    )


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of the whole documents table."""
    return repeated_lines(read_corpus(spark, data_dir))
