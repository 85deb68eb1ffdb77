"""Term pipelines: tokenise, drop stop words, stem and count terms in hash
buckets.

Stemming runs where the words are (Arrow-batched UDFs that stem each
distinct word of a batch once): on term occurrences in the Naive Bayes path
and on each document's word array in the forest path. The pipelines stay
narrow up to the per-document bucket count: no shuffle by term, whose most
common words would each land in one task, and no regrouping of the
documents. The vocabulary report stems the distinct terms of the corpus.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.functions import porter
from newsframe.functions.text import (
    NUM_FEATURES,
    drop_stop_words,
    naive_bayes_terms,
    term_bucket,
)
from newsframe.session import bound_arrow_batches


cloudpickle.register_pickle_by_value(porter)
_stem_batch = F.pandas_udf(porter.stem_series, T.StringType())
_stem_arrays = F.arrow_udf(porter.stem_lists, T.ArrayType(T.StringType()))


def stem_arrays(terms: Column) -> Column:
    """Each term of an array replaced by its Porter stem, in order (NULL stays NULL)."""
    return _stem_arrays(terms)


def tokenize_documents(docs: DataFrame, text_col: str = "text", out: str = "terms") -> DataFrame:
    """Add the Naive Bayes path's term array of ``text_col``."""
    return docs.withColumn(out, naive_bayes_terms(F.col(text_col)))


def remove_stopwords(df: DataFrame, terms_col: str = "terms", out: str | None = None) -> DataFrame:
    """Drop English stop words from an array column, keeping order and repeats."""
    return df.withColumn(out or terms_col, drop_stop_words(F.col(terms_col)))


def explode_terms(df: DataFrame, keys: list[str], terms_col: str = "terms", outer: bool = False) -> DataFrame:
    """One row per term occurrence: keys, ``pos`` and ``term``; with ``outer``
    a row without terms gives one row with ``pos`` and ``term`` NULL."""
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select(*keys, explode(terms_col).alias("pos", "term"))


def stem_vocabulary(occurrences: DataFrame, doc_key: str) -> DataFrame:
    """Every distinct term with its stem, document frequency and total count."""
    stats = occurrences.groupBy("term").agg(
        F.count_distinct(doc_key).alias("docs"), F.count(F.lit(1)).alias("occurrences")
    )
    return stats.withColumn("stem", _stem_batch(F.col("term"))).select("term", "stem", "docs", "occurrences")


def restem_arrays(df: DataFrame, terms_col: str, out: str) -> DataFrame:
    """Add ``out``: the terms of ``terms_col`` replaced by their stems, in order.

    A worker gets a few megabytes of terms at a time, however many documents there are.
    """
    bound_arrow_batches(df.sparkSession)
    return df.withColumn(out, stem_arrays(F.col(terms_col)))


def bucket_counts(stemmed: DataFrame, keys: list[str], num_features: int = NUM_FEATURES) -> DataFrame:
    """Term counts per document and hash bucket: keys, ``bucket``, ``tf``."""
    return (
        stemmed.withColumn("bucket", term_bucket(F.col("stem"), num_features))
        .groupBy(*keys, "bucket")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def stemmed_terms(docs: DataFrame, keys: list[str], text: Column, outer: bool = False) -> DataFrame:
    """Occurrences ``keys, pos, term, stem`` of the Naive Bayes terms of ``text``
    after stop-word removal; with ``outer`` a document without terms keeps one
    row with NULL ``pos``, ``term`` and ``stem``."""
    # Explode first and stem the single words: a stemmed array under the explode
    # would be computed twice, since Spark also filters on the exploded array.
    terms = docs.select(*keys, drop_stop_words(naive_bayes_terms(text)).alias("terms"))
    occ = explode_terms(terms, keys, outer=outer)
    return occ.withColumn("stem", _stem_batch(F.col("term")))
