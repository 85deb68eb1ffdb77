"""Multinomial Naive Bayes over hashed term counts, in table form.

With ``N`` documents, ``C`` labels, ``F`` buckets and smoothing ``λ``::

    log_prior[c]   = ln((docs[c] + λ) / (N + C·λ))
    log_prob[c, b] = ln((count[c, b] + λ) / (total[c] + F·λ))
    score[d, c]    = log_prior[c] + Σ_b tf[d, b] · log_prob[c, b]

A bucket the model does not list contributes ``ln(λ / (total[c] + F·λ))`` per
occurrence (``log_unseen``), so a document's score is
``log_prior + T·log_unseen + Σ tf·(log_prob - log_unseen)`` over listed buckets
only, where ``T`` is its number of terms. Scoring therefore needs one broadcast
join against at most ``F`` bucket rows and one aggregation per document; the
label set is tiny and held on the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.functions.text import ENGLISH_STOP_WORDS, NUM_FEATURES, term_bucket
from newsframe.operators.terms import bucket_counts, stemmed_terms
from newsframe.session import written

PRIORS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("label_index", T.IntegerType()),
    T.StructField("docs", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("log_prior", T.DoubleType()),
    T.StructField("log_unseen", T.DoubleType()),
])


@dataclass
class TopicModel:
    """A trained Naive Bayes topic model.

    ``priors`` has one row per label, ``weights`` one row per label and listed
    bucket; ``labels`` holds the priors rows on the driver in label order.
    """

    priors: DataFrame
    weights: DataFrame
    labels: list = field(default_factory=list)
    num_features: int = NUM_FEATURES
    smoothing: float = 1.0


def index_labels(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """Labels with their 0-based index in ascending code-point order and their
    document count. The label table is small, so a global window is fine."""
    from pyspark.sql.window import Window

    counts = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("docs"))
    return counts.select(
        F.col(label_col).alias("label"),
        (F.row_number().over(Window.orderBy(label_col)) - 1).cast("int").alias("label_index"),
        "docs",
    )


def _collect_labels(label_stats: DataFrame) -> list:
    return sorted(label_stats.collect(), key=lambda r: r["label"])


def train_naive_bayes(
    docs: DataFrame,
    doc_key: str,
    label_col: str = "label",
    text_col: str = "text",
    num_features: int = NUM_FEATURES,
    smoothing: float = 1.0,
) -> TopicModel:
    """Train on every document of ``docs``; none is held out."""
    spark = docs.sparkSession
    keyed = docs.select(F.col(doc_key).alias("_doc"), F.col(label_col).alias("label"), F.col(text_col).alias("_text"))
    # Counted by label at once: a task then holds at most a row per label and bucket,
    # however many documents it reads.
    counts = bucket_counts(stemmed_terms(keyed, ["label"], F.col("_text")), ["label"], num_features)
    class_bucket = written(counts.withColumnRenamed("tf", "count"), "term-counts")

    label_docs = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    label_totals = class_bucket.groupBy("label").agg(F.sum("count").alias("total"))
    stats = _collect_labels(label_docs.join(label_totals, "label", "left"))

    n_docs = sum(r["docs"] for r in stats)
    n_labels = len(stats)
    rows = []
    for index, r in enumerate(stats):
        total = r["total"] or 0
        rows.append((
            r["label"], index, r["docs"], total,
            math.log((r["docs"] + smoothing) / (n_docs + n_labels * smoothing)),
            math.log(smoothing / (total + num_features * smoothing)),
        ))
    priors = spark.createDataFrame(rows, PRIORS_SCHEMA)

    buckets = class_bucket.select("bucket").distinct()
    label_rows = F.array(*[
        F.struct(F.lit(r[0]).alias("label"), F.lit(float(r[3])).alias("total")) for r in rows
    ])
    grid = buckets.select("bucket", F.explode(label_rows).alias("l")).select("bucket", "l.label", "l.total")
    weights = (
        grid.join(class_bucket, ["label", "bucket"], "left")
        .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
        .withColumn(
            "log_prob",
            F.log((F.col("count") + smoothing) / (F.col("total") + num_features * smoothing)),
        )
        .select("label", "bucket", "count", "log_prob")
    )
    return TopicModel(priors, weights, [dict(zip(PRIORS_SCHEMA.names, r)) for r in rows], num_features, smoothing)


def model_table(model: TopicModel) -> DataFrame:
    """The model as one table: a row per label and listed bucket with its count,
    log_prob and the label's log_prior."""
    return model.weights.join(F.broadcast(model.priors.select("label", "log_prior")), "label")


def _bucket_deltas(model: TopicModel) -> DataFrame:
    """One row per listed bucket with ``d<i>`` = log_prob - log_unseen of label i.

    At most ``num_features`` rows, so it is always safe to broadcast.
    """
    wide = model.weights.select("bucket", "label", "log_prob")
    aggs = []
    for i, r in enumerate(model.labels):
        aggs.append(
            F.max(F.when(F.col("label") == r["label"], F.col("log_prob") - F.lit(r["log_unseen"]))).alias(f"d{i}")
        )
    return wide.groupBy("bucket").agg(*aggs)


def score_documents(model: TopicModel, docs: DataFrame, doc_key: str = "id", text_col: str = "articletext") -> DataFrame:
    """``doc_key`` and ``scores``: an array of (label, score) in label order.

    Every document gets every label; one without terms scores its priors.
    """
    keyed = docs.select(F.col(doc_key).alias("_doc"), F.col(text_col).alias("_text"))
    # The outer explode keeps documents without terms (one row, NULL term) in
    # the same pass, so they still get a score from the priors alone.
    occ = stemmed_terms(keyed, ["_doc"], F.col("_text"), outer=True).withColumn(
        "bucket", term_bucket(F.col("stem"), model.num_features)
    )
    n = len(model.labels)
    deltas = _bucket_deltas(model)
    contrib = occ.join(F.broadcast(deltas), "bucket", "left").select(
        "_doc", F.col("term").isNotNull().cast("int").alias("_n"),
        *[F.coalesce(F.col(f"d{i}"), F.lit(0.0)).alias(f"d{i}") for i in range(n)],
    )
    per_doc = contrib.groupBy("_doc").agg(
        F.sum("_n").alias("_t"), *[F.sum(f"d{i}").alias(f"d{i}") for i in range(n)]
    )
    scores = F.array(*[
        F.struct(
            F.lit(r["label"]).alias("label"),
            (F.lit(r["log_prior"]) + F.col("_t") * F.lit(r["log_unseen"]) + F.col(f"d{i}")).alias("score"),
        )
        for i, r in enumerate(model.labels)
    ])
    return per_doc.select(F.col("_doc").alias(doc_key), scores.alias("scores"))


def explode_scores(scored: DataFrame, doc_key: str = "id") -> DataFrame:
    """One row per document and label: ``doc_key, label, score``."""
    return scored.select(doc_key, F.explode("scores").alias("s")).select(doc_key, "s.label", "s.score")


def best_label(scores_col: str = "scores"):
    """The (label, score) with the greatest score; ties after rounding to 9
    decimals go to the alphabetically first label."""
    ranked = F.transform(
        scores_col, lambda s: F.struct((-F.round(s["score"], 9)).alias("k"), s["label"].alias("label"), s["score"].alias("score"))
    )
    return F.array_min(ranked)


def predict_topics(model: TopicModel, docs: DataFrame, doc_key: str = "id", text_col: str = "articletext") -> DataFrame:
    """``doc_key, label, score``: the most likely topic of each document."""
    scored = score_documents(model, docs, doc_key, text_col)
    best = best_label()
    return scored.select(doc_key, best["label"].alias("label"), best["score"].alias("score"))


def save_model(model: TopicModel, path: str, text_settings: dict | None = None) -> None:
    """Store priors, weights and settings under ``path``, replacing what was there."""
    spark = model.priors.sparkSession
    model.priors.coalesce(1).write.mode("overwrite").parquet(f"{path}/priors")
    model.weights.write.mode("overwrite").parquet(f"{path}/weights")
    settings = {
        "num_features": model.num_features,
        "smoothing": model.smoothing,
        "tokenizer": "naive_bayes_terms",
        "stop_words": list(ENGLISH_STOP_WORDS),
        "stemmer": "porter1980",
        **(text_settings or {}),
    }
    spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.mode("overwrite").text(
        f"{path}/settings"
    )


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Load a model stored by ``save_model``."""
    settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
    priors = spark.read.schema(PRIORS_SCHEMA).parquet(f"{path}/priors")
    weights = spark.read.parquet(f"{path}/weights")
    labels = [r.asDict() for r in _collect_labels(priors)]
    labels.sort(key=lambda r: r["label_index"])
    return TopicModel(priors, weights, labels, int(settings["num_features"]), float(settings["smoothing"]))
