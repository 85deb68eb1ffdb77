"""Turn the documents table into token shards for language-model training.

Five stages, each on everything the one before kept: toxic documents go, one
document of each group of near-duplicates stays, documents that contain a
benchmark item go, sources are mixed to their target weights, and what is left is
written as fixed-stride token shards in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.llm import decontamination, mixing, simhash, token_shards, toxicity
from newsframe.llm.corpus import read_corpus, store_step
from newsframe.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass."""
    model = toxicity.train_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; without an id, all stay."""
    groups = simhash.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    passes = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("passes").alias("passes")).where("passes > 0")
    taken = docs.alias("d").join(passes.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")))
    return taken.select("d.*", F.explode(F.sequence(F.lit(1), F.col("p.passes"))).alias("_pass")).drop("_pass")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in the shared folder, and where each document lies in them."""
    return token_shards.write_shards(docs, token_shards.read_vocabulary(), run_folder(spark, "shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored rows of the last."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store_step(stage(spark, docs, sf_dir), "pipeline")
    return docs
