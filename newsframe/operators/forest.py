"""The second topic classifier: word counts of letters-only, stop-word-free,
stemmed text into a random forest (Spark ML), saved with its
label list as one pipeline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.functions.text import drop_stop_words, letter_words
from newsframe.operators.terms import restem_arrays


def cleaned_words(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """Add ``words`` (letters-only words) and ``stems`` (stop words removed,
    Porter-stemmed) and ``cleaned`` (the stems joined by spaces)."""
    words = docs.withColumn("words", letter_words(F.col(text_col))).withColumn(
        "_kept", drop_stop_words(F.col("words"))
    )
    stemmed = restem_arrays(words, "_kept", "stems").drop("_kept")
    return stemmed.withColumn("cleaned", F.array_join("stems", " "))


def train_forest(
    docs: DataFrame,
    label_col: str = "label",
    features_col: str = "stems",
    key_col: str = "path",
    seed: int = 7,
    num_trees: int = 24,
    max_depth: int = 10,
    num_features: int = 1 << 14,
) -> PipelineModel:
    """Fit label indexer, word counts and forest; the returned pipeline maps
    ``stems`` to ``forest_label``.

    The forest's bootstrap samples depend on which rows each partition holds
    and in what order, so the training set is laid out by ``key_col`` (hash
    partitioned into the session's number of shuffle partitions, sorted within
    each): the same corpus and seed give the same forest however the input was
    partitioned. Every word counts, in one of ``num_features`` hash buckets.
    """
    indexer = StringIndexer(inputCol=label_col, outputCol="_label_index", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(
        labelCol="_label_index", featuresCol="_features", predictionCol="_prediction",
        rawPredictionCol="_raw", probabilityCol="_probability",
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
    )
    # Fitting passes over the training set several times (indexer, one pass
    # per tree level); keep the cleaned corpus instead of recomputing it.
    train = (
        docs.where(F.col(features_col).isNotNull())
        .select(key_col, label_col, features_col)
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), key_col)
        .sortWithinPartitions(key_col)
        .persist()
    )
    counts = HashingTF(numFeatures=num_features, inputCol=features_col, outputCol="_features")
    fitted = Pipeline(stages=[indexer, counts, forest]).fit(train)
    train.unpersist()
    labels = fitted.stages[0].labels
    to_label = IndexToString(inputCol="_prediction", outputCol="forest_label", labels=labels)
    return PipelineModel(stages=[fitted.stages[1], fitted.stages[2], to_label])


def predict_forest(model: PipelineModel, docs: DataFrame, features_col: str = "stems") -> DataFrame:
    """Add ``forest_label``; documents without words are scored on an empty vector."""
    ready = docs.withColumn(features_col, F.coalesce(F.col(features_col), F.array().cast("array<string>")))
    out = model.transform(ready)
    return out.drop("_features", "_raw", "_probability", "_prediction")


def save_forest(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_forest(path: str) -> PipelineModel:
    return PipelineModel.load(path)
