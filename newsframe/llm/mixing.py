"""Mix sources to target weights, in whole documents and to the exact word.

Every source gets a target number of words. Whole passes over the source cover
as much of it as they can; the rest is a subset-sum problem: which documents
together have exactly the words still missing? It is solved on the number of
documents of each exact length, not on the documents, so its size follows the
number of different lengths. A seeded order then says which documents of a
length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsframe.llm.corpus import WORD, read_corpus, store_step

SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
SEED = 42
# Words that the exact search may still have to place after proportional filling.
SEARCH_WORDS = 1 << 17
# Documents of one source and length that are put in seeded order together.
ORDERED_TOGETHER = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words of each source: ``number``, ``source``, ``source_size``, ``target``.

    Sources take the weights in turn, by code point order with null last. The
    targets share the words of all sources in these proportions, but none
    exceeds ``max_passes`` times its source's size; what it would have got
    beyond that goes to the others by weight. A source is full if its limit for
    each unit of weight lies below what is left for those with higher limits, so
    one sorted pass finds the final shares.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("unit_limit", "number")
    every = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("most", F.lit(float(max_passes)) * F.col("source_size"))
        .withColumn("unit_limit", F.col("most") / F.col("weight"))
        .withColumn("before", F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(every) - F.col("before")) / F.col("weights_left"))
        .withColumn("unit_share", F.max(F.when(F.col("unit_limit") >= F.col("level"), F.col("level"))).over(every))
        .withColumn("target", F.coalesce(F.least("most", F.col("unit_share") * F.col("weight")), "most"))
        .select("number", "source", "source_size", "target")
    )


def fit_counts(lengths: list[int], counts: list[int], budget: int, search_words: int = SEARCH_WORDS) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    All lengths are filled in proportion, and the words still missing are placed
    by an exact search. If the documents left over can't make up the difference,
    up to ``search_words`` are given back and the search decides on those as well,
    which makes it exact for budgets up to that size.
    """
    total = sum(length * number for length, number in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    best: tuple[int, list[int]] | None = None
    for given_back in (0, search_words):
        filled = max(0, budget - given_back)
        taken = [number * filled // total for number in counts]
        missing = budget - sum(length * number for length, number in zip(lengths, taken))
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            if missing <= 2 * search_words:
                break
            if taken[i] < counts[i] and lengths[i] <= missing:
                taken[i] += 1
                missing -= lengths[i]
        off = _place(lengths, counts, taken, missing)
        if best is None or off < best[0]:
            best = off, taken
        if not off:
            break
    return best[1]


def _place(lengths: list[int], counts: list[int], taken: list[int], missing: int) -> int:
    """Add the documents to ``taken`` whose words come nearest to ``missing``; return how far off they are.

    Bounded-knapsack dynamic programming: for each sum of words it keeps the length
    that reached it first and how many documents of it, which leads back to the
    choice.
    """
    spare = [i for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]) if taken[i] < counts[i]]
    top = missing + min(missing, lengths[spare[0]])
    reached = np.zeros(top + 1, dtype=bool)
    reached[0] = True
    by_length = np.zeros(top + 1, dtype=np.int64)
    by_number = np.zeros(top + 1, dtype=np.int64)
    for i in spare:
        if reached[missing]:
            break
        length, moved = lengths[i], reached.copy()
        for number in range(1, min(counts[i] - taken[i], top // length) + 1):
            moved[length:] = moved[:-length].copy()
            moved[:length] = False
            new = moved & ~reached
            if not new.any():
                break
            reached |= new
            by_length[new], by_number[new] = i, number
    sums = np.flatnonzero(reached)
    nearest = int(sums[np.argmin(np.abs(sums - missing))])
    left = nearest
    while left:
        i, number = int(by_length[left]), int(by_number[left])
        taken[i] += number
        left -= number * lengths[i]
    return abs(nearest - missing)


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size")
    wanted = fit_counts(lengths["size"].tolist(), lengths["documents"].tolist(), int(lengths["budget"].iloc[0]))
    return lengths[["number", "size", "documents"]].assign(wanted=wanted)


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_passes: int = MAX_PASSES, seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns the columns of ``docs`` that the mix needs to be applied or checked:
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted of its
    source), ``passes`` (how often the document is taken, 0 to ``max_passes``) and
    ``taken`` (its words times its passes). Null texts have size 0; a text without
    words is taken with the whole passes over its source. A null source is a source
    of its own. Repeated rows are documents of their own, and the same rows give the
    same mix in any order. An empty table gives no rows.
    """
    sizes = store_step(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mixing",
    )
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_passes))).otherwise(F.lit(1))
    targets = (
        source_targets(sizes, weights, max_passes)
        .withColumn("whole_passes", whole.cast("int"))
        .withColumn("budget", F.greatest(F.round("target").cast("long") - F.col("whole_passes") * F.col("source_size"), F.lit(0)))
        .withColumnRenamed("source", "named")
    )
    targets = store_step(targets, "mixing")
    placed = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("named")))
        .select("doc_id", "size", "number", "source_size", "target", "whole_passes", "budget")
    )
    lengths = placed.where("size > 0").groupBy("number", "size", "budget").agg(F.count("*").alias("documents"))
    wanted = lengths.groupBy("number").applyInPandas(_fit_source, "number int, size long, documents long, wanted long")

    # Documents of one source and length are dealt to slots by a seeded hash, a
    # number of slots that follows their number. Slots fill in turn, so only the
    # documents of one slot are ever put in order together.
    order = F.xxhash64(F.lit(seed), "doc_id")
    slots = F.ceil(F.col("documents") / ORDERED_TOGETHER)
    dealt = (
        placed.join(wanted, ["number", "size"], "left")
        .withColumn("order", order)
        .withColumn("slot", F.coalesce(F.pmod(F.shiftright("order", 20), slots), F.lit(0)))
    )
    key = ["number", "size", "slot"]
    filled = (
        dealt.where("wanted > 0").groupBy(*key, "wanted").agg(F.count("*").alias("here"))
        .withColumn("room", F.col("wanted") - F.sum("here").over(Window.partitionBy("number", "size").orderBy("slot")) + F.col("here"))
        .select(*key, "room")
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy("order", "doc_id"))
    extra = F.coalesce((place <= F.col("room")).cast("int"), F.lit(0))
    return (
        dealt.join(filled, key, "left")
        .withColumn("passes", F.col("whole_passes") + extra)
        .select("doc_id", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: how many words it takes of each."""
    return mix_sources(read_corpus(spark, data_dir))
