"""Train the entity tagger on annotated files and judge it on files it hasn't seen."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.operators.entities import chunk_mentions
from newsframe.operators.tagger import OUTSIDE, tag_sentences, train_tagger
from newsframe.plans.classification import held_out
from newsframe.plans.linking import gold_sentences, read_tagged_corpus
from newsframe.session import run_folder, written


def _mentions(sentences: DataFrame, tags: str) -> DataFrame:
    """``path, start, end, type, words`` of each run of one tag other than O."""
    runs = sentences.select("path", "positions", "tokens", F.explode(chunk_mentions("tokens", tags, split_on_type=True)).alias("run"))
    return runs.select(
        "path", F.element_at("positions", F.col("run.start_pos") + 1).alias("start"), F.element_at("positions", F.col("run.end_pos")).alias("end"),
        F.col("run.type").alias("type"), F.slice("tokens", F.col("run.start_pos") + 1, F.col("run.end_pos") - F.col("run.start_pos")).alias("words"),
    )


def tagger_report(known: DataFrame, judged: DataFrame) -> DataFrame:
    """Per entity type, and as ``ALL`` over all, how well ``judged`` sentences are tagged.

    ``known`` are the sentences learned from. A mention counts as new if none of theirs
    has the same words. Shares without a denominator are NULL.
    """
    keys = ["path", "start", "end", "type"]
    learned = _mentions(known, "gold")
    seen = learned.select("words").distinct().withColumn("seen", F.lit(True))
    gold = _mentions(judged, "gold").join(seen, "words", "left").select(*keys, F.lit(True).alias("gold"), F.col("seen").isNull().alias("new"))
    predicted = _mentions(judged, "tags").select(*keys, F.lit(True).alias("predicted"))
    both = gold.join(predicted, keys, "full")
    right = F.col("gold") & F.col("predicted")
    # Types that only the known sentences have get a row of zeros.
    types = known.unionByName(judged.select(known.columns)).select(F.explode("gold").alias("type")).where(F.col("type") != OUTSIDE).distinct()
    counts = types.join(both.groupBy("type").agg(
        F.count("gold").alias("gold"), F.count_if("new").alias("new_gold"), F.count("predicted").alias("predicted"),
        F.count_if(right).alias("tp"), F.count_if(right & F.col("new")).alias("new_tp"),
    ), "type", "left").na.fill(0)
    names = ["gold", "new_gold", "predicted", "tp", "new_tp"]
    overall = counts.agg(F.lit("ALL").alias("type"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))
    return counts.unionByName(overall).select(
        "type", *names, F.try_divide("tp", "predicted").alias("precision"), F.try_divide("tp", "gold").alias("recall"),
    ).withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a tagger from four fifths of the annotated files, save and reload it, and judge it on the rest."""
    sentences = written(gold_sentences(read_tagged_corpus(spark, data_dir)), "entity-tagger")
    known, unseen = sentences.where(~held_out(F.col("path"))), sentences.where(held_out(F.col("path")))
    folder = f"{run_folder(spark, 'entity-tagger')}/model"
    train_tagger(known).save(folder)
    judged = written(tag_sentences(PipelineModel.load(folder), unseen, ["path", "sentence"]), "entity-tagger")
    return tagger_report(known, judged)
