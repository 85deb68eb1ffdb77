"""Keep the topic model current with what the newsroom's feeds have delivered.

Stored articles carry the category of the feed that brought them. Those of a
category that the training corpus knows become training documents, except for the
newest day's, on which the old and the new model are compared. The new model
replaces the old one only if it labels more of them right.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.operators import naive_bayes as nb
from newsframe.operators.articles import normalised_category
from newsframe.session import run_folder, written
from newsframe.sources.corpus import labelled_documents
from newsframe.sources.store import VERSIONS_SCHEMA
from newsframe.sources.tables import read_table, spread


@dataclass
class ModelFolder:
    """Topic models under one folder, of which the last one published is in use.

    A model is named in the log only after all its files are written, so readers open
    either the old model or the new one. Earlier models stay for readers that have
    them open.
    """

    spark: SparkSession
    root: str

    def publish(self, model: nb.TopicModel) -> str:
        """Store ``model`` and put it in use."""
        log = f"{self.root}/versions"
        self.spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("ignore").parquet(log)
        newest = self.spark.read.schema(VERSIONS_SCHEMA).parquet(log).agg(F.max("version")).first()[0] or 0
        location = f"{self.root}/model-{newest + 1}-{uuid.uuid4().hex[:12]}"
        nb.save_model(model, location)
        self.spark.createDataFrame([(newest + 1, location)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        return location

    def current(self) -> nb.TopicModel:
        """The model in use."""
        log = self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.root}/versions")
        return nb.load_model(self.spark, log.agg(F.max_by("location", "version")).first()[0])


def feed_labelled(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, label, text, newest`` of the articles whose feed's category is one of ``labels``.

    ``newest`` marks those stored less than 24 hours before the latest of them.
    """
    known = articles.select("id", normalised_category().alias("label"), F.col("articletext").alias("text"), "crawleddatetime").join(
        F.broadcast(labels.select("label").distinct()), "label", "left_semi")
    latest = known.agg(F.max("crawleddatetime")).scalar()
    newest = F.col("crawleddatetime") > latest - F.expr("interval 24 hours")
    return known.select("id", "label", "text", F.coalesce(newest, F.lit(False)).alias("newest"))


def comparison(labels: DataFrame, labelled: DataFrame, judged: DataFrame) -> DataFrame:
    """For each label, and in a row without one for all: training and test articles, and
    how many of the latter each model has right.

    ``judged`` holds ``label`` and what the models say, ``old`` and ``new``.
    """
    def right(model: str) -> Column:
        return F.count_if(F.col("label") == F.col(model)).alias(f"{model}_correct")

    articles = labelled.groupBy("label").agg(F.count_if(~F.col("newest")).alias("trained"), F.count_if("newest").alias("tested"))
    counts = ["trained", "tested", "old_correct", "new_correct"]
    rows = (
        labels.select("label").distinct().join(articles, "label", "left")
        .join(judged.groupBy("label").agg(right("old"), right("new")), "label", "left").na.fill(0, counts)
    )
    sums = rows.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts))
    return rows.select("label", *counts).unionByName(sums.withColumn("label", F.lit(None).cast("string")))


def retrain(models: ModelFolder, corpus: DataFrame, articles: DataFrame) -> DataFrame:
    """Train on ``corpus`` (``path, label, text``) and the older ``articles``; publish if better.

    The model in use labels the newest articles as well as the new one does. Returns
    ``comparison`` with ``adopted``, whether the new model is now in use. A draw keeps
    the old one.
    """
    labelled = written(feed_labelled(articles, corpus), "retraining")
    older = labelled.where(~F.col("newest")).select(F.concat(F.lit("article "), "id").alias("path"), "label", "text")
    documents = corpus.select(F.concat(F.lit("file "), "path").alias("path"), "label", "text").unionByName(older)
    new, tests = nb.train_naive_bayes(documents, doc_key="path"), labelled.where("newest")
    said = [nb.predict_topics(model, tests, "id", "text").select("id", F.col("label").alias(name))
            for name, model in (("old", models.current()), ("new", new))]
    judged = tests.select("id", "label").join(said[0], "id").join(said[1], "id")
    report = written(comparison(corpus, labelled, judged), "retraining")
    sums = report.where("label is null").first()
    adopted = sums["new_correct"] > sums["old_correct"]
    if adopted:
        models.publish(new)
    return report.withColumn("adopted", F.lit(adopted))


def retrain_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the corpus model with stored articles, and adopt the result if it does better on the newest."""
    corpus = labelled_documents(spread(read_table(spark, data_dir, "corpus_files", ["path", "content"])))
    models = ModelFolder(spark, run_folder(spark, "topic-models"))
    models.publish(nb.train_naive_bayes(corpus, doc_key="path"))
    return retrain(models, corpus, spread(read_table(spark, data_dir, "articles", ["id", "articletext", "parentcategory", "crawleddatetime"])))
