"""Compare the wording of each language's sources, and list each source's telltale terms.

A term is a run of letters of any script, in lower case where it is A to Z.
Each language keeps the terms that occur in enough of its documents. A term's
share in a source is smoothed and scaled to whole numbers, so every sum is
exact. Two sources differ by the sum of their shares' differences; a source's
telltale terms are those whose share there exceeds the language's share most.

Terms are strings, but only their 64-bit digests are shuffled for counting:

1. each task counts the terms of its documents by source and writes them with
   their digests to the shared folder;
2. counts by digest find the digests that occur in enough documents;
3. only for these, the least and the greatest string are looked up. Where they
   differ, several terms share the digest, and these few are counted by string;
4. strings are joined back to the terms that may be in the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsframe.llm.corpus import byte_values, read_corpus, store_step, text_bytes

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5

# Letters of A to Z become lower case, other ASCII characters a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))

# Counted terms that a task holds before it passes them on, and terms of a
# language on which one task compares its sources.
TERMS_HELD = 1_000_000
TERMS_COMPARED = 5_000

# Digests, of eight bytes each, up to which all tasks get a copy. More are joined by a shuffle.
DIGESTS_COPIED = 1_000_000

COUNTED = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, for one task."""
    words: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for group, terms in words.items():
            lang, source = (pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in group)
            term = pa.array(terms.keys(), pa.binary()).cast(pa.string())
            n, in_docs = pa.array(terms.values(), pa.int64()), pa.array(map(docs[group].__getitem__, terms), pa.int64())
            yield pa.record_batch([lang, source, term, n, in_docs], ["lang", "source", "term", "n", "docs"])
        words.clear()
        docs.clear()

    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, byte_values(batch.column("text"))):
            terms = text.translate(LETTERS).split()
            words[group].update(terms)
            docs[group].update(set(terms))
        if sum(map(len, words.values())) >= TERMS_HELD:
            yield from counted()
    yield from counted()


def count_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Terms counted by task: ``lang, source, digest, n, docs, term``, as written to the
    shared folder. A term may have several rows, and several terms one digest."""
    texts = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), text_bytes().alias("text")
    )
    counted = texts.mapInArrow(_count_terms, COUNTED)
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    return store_step(counted.select("lang", "source", digest.alias("digest"), "n", "docs", "term"), "source-terms")


def _copied_if_few(digests: DataFrame) -> DataFrame:
    return F.broadcast(digests) if digests.count() <= DIGESTS_COPIED else digests


def kept_terms(counted: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The terms that each language keeps, counted by source.

    Returns ``(counts, names)``: ``lang, source, digest, part, n`` for each source
    that has the term, and the string of each ``digest, part``. ``part`` is empty
    unless terms share the digest; it is then the term itself.
    """
    frequent = F.sum("docs").over(Window.partitionBy("lang", "digest")) >= min_documents
    by_digest = (
        counted.drop("term").repartition("lang", "digest")  # once for both steps: a term has at most one row a task and source
        .groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    by_digest = store_step(by_digest.withColumn("frequent", frequent).where("frequent").drop("frequent"), "source-terms")

    digests = _copied_if_few(by_digest.select("digest").distinct())
    strings = (
        counted.select("digest", "term").join(digests, "digest", "left_semi").distinct()
        .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("greatest"))
    )
    strings = store_step(strings, "source-terms")
    shared = _copied_if_few(strings.where("term != greatest").select("digest"))

    split = (
        counted.join(shared, "digest", "left_semi")
        .groupBy("lang", "source", "digest", F.col("term").alias("part")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumn("frequent", F.sum("docs").over(Window.partitionBy("lang", "digest", "part")) >= min_documents)
        .where("frequent")
    )
    single = by_digest.join(shared, "digest", "left_anti")
    columns = ["lang", "source", "digest", "part", "n"]
    counts = single.withColumn("part", F.lit("")).select(columns).union(split.select(columns))
    names = strings.where("term = greatest").select("digest", F.lit("").alias("part"), "term").union(
        split.select("digest", "part", F.col("part").alias("term")).distinct()
    )
    return store_step(counts, "source-terms"), names


def _share(n: str, total: str) -> Column:
    """A term's smoothed share as a whole number of billionths, plus one."""
    return F.expr(
        f"1 + (cast({n} + {SMOOTHING} as decimal(20)) * {SCALE}) div (cast({total} as decimal(20)) + {SMOOTHING} * cast(terms as decimal(20)))"
    )


def _compare_sources(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Sum of differences between all sources of a language over one deal of its terms."""
    listed = rows["digest"].isna()
    sources = rows.loc[listed].sort_values("source")
    names = sources["source"].to_numpy(object)
    rows = rows[~listed]
    term = rows.groupby(["digest", "part"], sort=False).ngroup().to_numpy()
    table = np.repeat(sources["share"].to_numpy(np.int64)[:, None], term.max(initial=-1) + 1, axis=1)
    table[np.searchsorted(names, rows["source"].to_numpy(object)), term] = rows["share"].to_numpy()
    sums = np.array([np.abs(table - one).sum(axis=1) for one in table], np.int64)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": names[one], "item": names[other], "value": sums[one, other]})


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, digest_bits: int = 64
) -> DataFrame:
    """Differences between the sources of each language, and each source's telltale terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as ''. Returns
    ``lang, source, part, item, value, rank``. In part ``pair``, items are the
    language's other sources and values the summed differences, 0 if the language
    keeps no term. In part ``term``, items are the ``top_terms`` terms whose share
    in the source exceeds that in the language most. Ranks start at 1, by falling
    value, then by item. No documents give no rows; columns other than the three
    are ignored.
    """
    counts, names = kept_terms(count_terms(docs, digest_bits), min_documents)
    term = ["lang", "digest", "part"]
    in_lang = counts.groupBy(term).agg(F.sum("n").alias("lang_n"))
    langs = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
        .join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("deals", F.ceil(F.greatest("terms", F.lit(1)) / TERMS_COMPARED))
    )
    sources = store_step(sources, "source-terms")
    shares = store_step(
        counts.join(in_lang, term).join(sources, ["lang", "source"])
        .select("lang", "source", "digest", "part", "deals", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share")),
        "source-terms",
    )
    absent = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(F.lit(0)).alias("share")
    every_deal = F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal")
    dealt = shares.select("lang", "source", F.col("digest").cast("string").alias("digest"), "part", "share", F.pmod("digest", "deals").alias("deal"))
    listed = sources.select("lang", "source", F.lit(None).cast("string").alias("digest"), F.lit("").alias("part"), absent, every_deal)
    sums = dealt.union(listed).groupBy("lang", "deal").applyInPandas(_compare_sources, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    above = shares.where("share > lang_share").withColumn("value", F.expr("share - lang_share"))
    leading = above.withColumn("place", F.rank().over(best)).where(F.col("place") <= top_terms)
    terms = leading.join(names, ["digest", "part"]).withColumnRenamed("term", "item")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int").alias("rank")
    columns = ["lang", "source", F.lit("pair").alias("part"), "item", "value", place]
    ranked_terms = terms.select(*columns).withColumn("part", F.lit("term")).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).union(ranked_terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the stored documents differ in wording, by language."""
    return source_divergence(read_corpus(spark, data_dir))
