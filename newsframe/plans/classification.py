"""Topic classification jobs over a folder of news tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs whose work
includes writing (models, label updates, exports) write under a fresh run
folder inside the session's ``spark.checkpoint.dir`` and return what they wrote.

The Naive Bayes path trains on the labelled corpus (Treebank-style terms, stop
words removed, Porter stems, 50,000 MD5 buckets) and scores articles in the
same way; the forest path uses letters-only words. Business rules (publisher
``Sports`` category, too-short text) apply after either model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.operators import articles as art
from newsframe.operators import forest as rf
from newsframe.operators import naive_bayes as nb
from newsframe.operators import terms as tm
from newsframe.session import checkpoint, run_folder
from newsframe.sources import corpus as cp
from newsframe.sources import keyed as kf
from newsframe.sources.store import ArticleStore
from newsframe.sources.tables import read_table, spread, table_path

CLASSIFY_BATCH = 100
LINK_BATCH = 10


def _articles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "articles", columns)


def _texts(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Articles whose text feeds per-row tokenising, spread over the cores."""
    return spread(read_table(spark, data_dir, "articles", columns))


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.labelled_documents(spread(read_table(spark, data_dir, "corpus_files", ["path", "content"])))


def train_topic_model(spark: SparkSession, data_dir: str) -> nb.TopicModel:
    """The Naive Bayes topic model trained on the whole labelled corpus."""
    return nb.train_naive_bayes(_corpus(spark, data_dir), doc_key="path")


# --- work queues -----------------------------------------------------------


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles waiting for a topic (NULL or '')."""
    a = _articles(spark, data_dir, ["id", "crawleddatetime", "classifiedcategory"])
    return art.filter_pending(a).select("id", "crawleddatetime", F.col("classifiedcategory").isNull().alias("was_null"))


def newest_pending_for_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch one classification pass takes: the 100 newest pending articles."""
    a = _articles(spark, data_dir, ["id", "crawleddatetime", "classifiedcategory"])
    return art.newest_first(art.filter_pending(a), CLASSIFY_BATCH).select("id", "crawleddatetime", "rank")


def newest_pending_for_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch one linking pass takes: the 10 newest articles without links."""
    a = _articles(spark, data_dir, ["id", "crawleddatetime", "wikilinks"])
    return art.newest_first(art.filter_pending(a, "wikilinks"), LINK_BATCH).select("id", "crawleddatetime", "rank")


def gate_short_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending articles marked too short to classify (at most 150 UTF-8 bytes or NULL)."""
    a = _articles(spark, data_dir, ["id", "articletext", "classifiedcategory"])
    return art.gate_short_articles(art.filter_pending(a)).select("id", "text_bytes", "too_small")


# --- corpus ----------------------------------------------------------------


def read_labelled_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw corpus files as labelled Latin-1 documents."""
    return _corpus(spark, data_dir)


def build_training_corpus(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """Write the corpus as JSON lines (and its counts beside it) and return the
    lines as read back."""
    out = run_folder(spark, "training-corpus")
    docs = _corpus(spark, data_dir)
    cp.write_corpus_jsonl(docs, f"{out}/corpus", mode)
    cp.corpus_counts(docs).coalesce(1).write.mode("overwrite").parquet(f"{out}/counts")
    return cp.read_corpus_jsonl(spark, f"{out}/corpus")


def read_corpus_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON-lines corpus read back strictly as label and text."""
    out = run_folder(spark, "training-corpus")
    cp.write_corpus_jsonl(_corpus(spark, data_dir), f"{out}/corpus", "overwrite")
    return cp.read_corpus_jsonl(spark, f"{out}/corpus")


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents per label, with the total."""
    return cp.corpus_counts(_corpus(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic names with their training index (alphabetical) and document count."""
    return nb.index_labels(_corpus(spark, data_dir))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes terms of each training document."""
    return tm.tokenize_documents(_corpus(spark, data_dir)).select("path", "label", "terms")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training terms without English stop words."""
    return tm.remove_stopwords(tm.tokenize_documents(_corpus(spark, data_dir))).select("path", "terms")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus term (after stop words) with its Porter stem and frequencies."""
    docs = tm.remove_stopwords(tm.tokenize_documents(_corpus(spark, data_dir)))
    return tm.stem_vocabulary(tm.explode_terms(docs, ["path"]), "path")


def hash_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stemmed-term counts of each training document in 50,000 buckets."""
    docs = _corpus(spark, data_dir)
    return tm.bucket_counts(tm.stemmed_terms(docs, ["path"], F.col("text")), ["path"])


# --- Naive Bayes -----------------------------------------------------------


def train_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole corpus, save the model, and return it as a table."""
    model = train_topic_model(spark, data_dir)
    nb.save_model(model, f"{run_folder(spark, 'topic-model')}/model")
    return nb.model_table(model).select("label", "bucket", "count", "log_prob", "log_prior")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and topic, the Naive Bayes log score."""
    a = _texts(spark, data_dir, ["id", "articletext"])
    return nb.explode_scores(nb.score_documents(train_topic_model(spark, data_dir), a))


def predict_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely topic of every article."""
    a = _texts(spark, data_dir, ["id", "articletext"])
    return nb.predict_topics(train_topic_model(spark, data_dir), a)


def label_pending(model: nb.TopicModel, pending: DataFrame) -> DataFrame:
    """Pending rows with ``model_label``, ``too_small`` and rule-based ``classifiedcategory``."""
    predicted = nb.predict_topics(model, pending.select("id", "articletext")).select(
        "id", F.col("label").alias("model_label")
    )
    gated = art.gate_short_articles(pending.drop("classifiedcategory"))
    return art.apply_rules(gated.join(predicted, "id"))


def _store(spark: SparkSession, data_dir: str, job: str) -> ArticleStore:
    return ArticleStore.create(spark, table_path(data_dir, "articles"), f"{run_folder(spark, job)}/store")


def classify_pending_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pending articles by model and business rules, and store the labels."""
    cols = ["id", "articletext", "category", "parentcategory", "crawleddatetime", "classifiedcategory"]
    pending = spread(art.filter_pending(_articles(spark, data_dir, cols)))
    labelled = checkpoint(label_pending(train_topic_model(spark, data_dir), pending).select("id", "classifiedcategory", "model_label"))
    store = _store(spark, data_dir, "classify")
    store.update_categories(labelled, batch=1)
    return labelled


def entry_newest_pending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each of the 100 newest unclassified articles, rules applied."""
    cols = ["id", "articletext", "category", "crawleddatetime", "classifiedcategory"]
    batch = art.newest_first(art.filter_pending(_articles(spark, data_dir, cols)), CLASSIFY_BATCH)
    labelled = label_pending(train_topic_model(spark, data_dir), batch.drop("rank"))
    return labelled.select("id", "crawleddatetime", "classifiedcategory")


def classify_pending_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every pending article with its Naive Bayes topic (no rules) and store it."""
    pending = spread(art.filter_pending(_articles(spark, data_dir, ["id", "articletext", "classifiedcategory"])))
    labels = checkpoint(nb.predict_topics(train_topic_model(spark, data_dir), pending).select(
        "id", F.col("label").alias("classifiedcategory")
    ))
    _store(spark, data_dir, "classify-nb").update_categories(labels, batch=1)
    return labels


def category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model label before the Sports override against the feed's category."""
    cols = ["id", "articletext", "category", "parentcategory", "classifiedcategory"]
    pending = art.filter_pending(_articles(spark, data_dir, cols))
    return art.category_agreement(label_pending(train_topic_model(spark, data_dir), pending))


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after applying this pass's labels by id."""
    cols = ["id", "articletext", "category", "parentcategory", "classifiedcategory"]
    pending = art.filter_pending(_articles(spark, data_dir, cols))
    labelled = label_pending(train_topic_model(spark, data_dir), pending).select("id", "classifiedcategory")
    store = _store(spark, data_dir, "apply-updates")
    store.update_categories(labelled, batch=1)
    current = store.articles().select("id", "classifiedcategory")
    updated_ids = store.category_updates().select("id", F.lit(True).alias("changed"))
    return current.join(updated_ids, "id", "left").select(
        "id", "classifiedcategory", F.coalesce("changed", F.lit(False)).alias("changed")
    )


def save_and_reload_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, then score every article with the reloaded copy."""
    path = f"{run_folder(spark, 'topic-model')}/model"
    nb.save_model(train_topic_model(spark, data_dir), path)
    reloaded = nb.load_model(spark, path)
    a = _texts(spark, data_dir, ["id", "articletext"])
    pred = nb.predict_topics(reloaded, a)
    return pred.join(F.broadcast(reloaded.priors.select("label", "label_index")), "label").select(
        "id", "label", "label_index"
    )


def classify_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the pending backlog newest first in passes of 100.

    Pass ``k`` holds the articles ranked ``100(k-1)+1 .. 100k`` in the polling
    order, so all passes are labelled in one distributed job and written as one
    update batch per pass; the store then reads as after the last pass.
    """
    cols = ["id", "articletext", "category", "crawleddatetime", "classifiedcategory"]
    pending = art.filter_pending(_articles(spark, data_dir, cols))
    ranked = art.newest_first(pending, None)
    labelled = checkpoint(label_pending(train_topic_model(spark, data_dir), ranked).select(
        "id", F.ceil(F.col("rank") / CLASSIFY_BATCH).cast("int").alias("pass"), "classifiedcategory"
    ))
    store = _store(spark, data_dir, "classify-backlog")
    store.update_categories(labelled, batch="pass")
    return labelled


# --- forest ----------------------------------------------------------------


def clean_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only words of each article and the stemmed, stop-word-free text."""
    a = _texts(spark, data_dir, ["id", "articletext"])
    return rf.cleaned_words(a, "id", "articletext").select("id", "words", "cleaned")


def classify_pending_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pending articles with the random forest and the business rules,
    saving and reloading the forest before scoring."""
    corpus = rf.cleaned_words(_corpus(spark, data_dir), "path", "text")
    path = f"{run_folder(spark, 'forest')}/model"
    rf.save_forest(rf.train_forest(corpus), path)
    model = rf.load_forest(path)
    cols = ["id", "articletext", "category", "classifiedcategory"]
    pending = rf.cleaned_words(spread(art.filter_pending(_articles(spark, data_dir, cols))), "id", "articletext")
    scored = art.gate_short_articles(rf.predict_forest(model, pending))
    labelled = checkpoint(art.apply_rules(scored, "forest_label").select("id", "classifiedcategory"))
    _store(spark, data_dir, "classify-forest").update_categories(labelled, batch=1)
    return labelled


# --- keyed files -----------------------------------------------------------


def held_out(path: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth, by the digest of its path."""
    return F.conv(F.substring(F.md5(path), 1, 8), 16, 10).cast("long") % 5 == 0


def confusion(labels: DataFrame, predicted: DataFrame) -> DataFrame:
    """Counts of each pair of a document's ``label`` and what each classifier says.

    ``predicted`` has ``label`` and the columns ``naive_bayes`` and ``forest``. Every
    ordered pair of ``labels`` gets a row, with the documents of ``label``, those
    that either classifier gives ``predicted``, and the share each has right overall.
    """
    known = labels.agg(F.array_sort(F.collect_set("label")).alias("known"))
    pairs = known.select("known", F.explode("known").alias("label")).select("label", F.explode("known").alias("predicted"))
    for name in ("naive_bayes", "forest"):
        counts = predicted.groupBy("label", F.col(name).alias("predicted")).agg(F.count(F.lit(1)).alias(name))
        pairs = pairs.join(counts, ["label", "predicted"], "left")
    sizes = predicted.groupBy("label").agg(F.count(F.lit(1)).alias("held_out"))
    right = predicted.agg(*(F.avg((F.col("label") == F.col(name)).cast("double")) for name in ("naive_bayes", "forest"))).first()
    return pairs.join(sizes, "label", "left").na.fill(0, ["held_out", "naive_bayes", "forest"]).select(
        "label", "predicted", "held_out", "naive_bayes", "forest",
        F.lit(right[0]).cast("double").alias("naive_bayes_accuracy"), F.lit(right[1]).cast("double").alias("forest_accuracy"),
    )


def classifier_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers, trained on four fifths of the corpus, judged on the rest."""
    corpus = _corpus(spark, data_dir)
    kept, tested = corpus.where(~held_out(F.col("path"))), corpus.where(held_out(F.col("path")))
    bayes = nb.predict_topics(nb.train_naive_bayes(kept, doc_key="path"), tested, "path", "text")
    forest = rf.predict_forest(rf.train_forest(rf.cleaned_words(kept, "path", "text")), rf.cleaned_words(tested, "path", "text"))
    both = forest.select("path", "label", F.col("forest_label").alias("forest")).join(
        bayes.select("path", F.col("label").alias("naive_bayes")), "path"
    )
    return confusion(corpus.select("label").distinct(), checkpoint(both))


def export_pending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each article with a NULL topic as a keyed document and return the
    export as read back."""
    a = _articles(spark, data_dir, ["id", "articletext", "classifiedcategory"])
    todo = art.filter_pending(a, blank_is_pending=False).select("id", F.col("articletext").alias("text"))
    out = f"{run_folder(spark, 'export')}/pending"
    return kf.export_documents(todo, out)


def read_keyed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped prediction files keyed by the article id in their names."""
    return kf.keyed_files(read_table(spark, data_dir, "prediction_inbox"))


def load_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply dropped prediction files to the store: newest file per id wins."""
    latest = kf.latest_label_per_id(kf.keyed_files(read_table(spark, data_dir, "prediction_inbox")))
    known = latest.join(_articles(spark, data_dir, ["id"]), "id", "left_semi")
    _store(spark, data_dir, "predictions").update_categories(known, batch=1)
    return known


def lookup_articles_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles named by dropped prediction files."""
    ids = kf.keyed_files(read_table(spark, data_dir, "prediction_inbox")).select("id").distinct()
    a = _articles(spark, data_dir, ["id", "title", "link", "articletext"])
    return a.join(ids, "id", "left_semi")


# --- store reports ---------------------------------------------------------


def daily_articles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per day and feed category, with how many have a topic."""
    return art.daily_articles_by_category(
        _articles(spark, data_dir, ["crawleddatetime", "parentcategory", "classifiedcategory"])
    )


def validate_article_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a store rule; also written to a quarantine table."""
    issues = art.validate_article_store(_articles(spark, data_dir))
    out = f"{run_folder(spark, 'store-check')}/quarantine"
    issues.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_pubdatetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed publication time of every stored article."""
    return art.with_published_at(_articles(spark, data_dir, ["id", "pubdatetime"]))


def approx_article_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate body-size percentiles per feed category."""
    return art.article_length_quantiles(_articles(spark, data_dir, ["articletext", "parentcategory"]))


# --- reference SQL ---------------------------------------------------------
# DuckDB statements over views named like the tables; tests compare the jobs
# above with them.

PENDING_ARTICLES_SQL = """
SELECT id, crawleddatetime, classifiedcategory IS NULL AS was_null
FROM articles
WHERE classifiedcategory IS NULL OR classifiedcategory = ''
"""

NEWEST_PENDING_FOR_CLASSIFICATION_SQL = """
SELECT id, crawleddatetime, rank FROM (
  SELECT id, crawleddatetime,
         CAST(row_number() OVER (ORDER BY crawleddatetime DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
  FROM articles
  WHERE classifiedcategory IS NULL OR classifiedcategory = ''
) WHERE rank <= 100
"""

NEWEST_PENDING_FOR_LINKING_SQL = """
SELECT id, crawleddatetime, rank FROM (
  SELECT id, crawleddatetime,
         CAST(row_number() OVER (ORDER BY crawleddatetime DESC NULLS FIRST, id DESC) AS INTEGER) AS rank
  FROM articles
  WHERE wikilinks IS NULL OR wikilinks = ''
) WHERE rank <= 10
"""

SHORT_ARTICLES_SQL = """
SELECT id, CAST(strlen(articletext) AS INTEGER) AS text_bytes,
       articletext IS NULL OR strlen(articletext) <= 150 AS too_small
FROM articles
WHERE classifiedcategory IS NULL OR classifiedcategory = ''
"""

DAILY_ARTICLES_BY_CATEGORY_SQL = """
SELECT CAST(crawleddatetime AS DATE) AS day,
       lower(regexp_replace(parentcategory, '^\\s+|\\s+$', '', 'g')) AS category,
       count(*) AS n_articles,
       count(*) FILTER (WHERE classifiedcategory IS NOT NULL AND classifiedcategory <> '') AS n_classified
FROM articles
GROUP BY ALL
"""

CORPUS_COUNTS_SQL = """
WITH docs AS (SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS label FROM corpus_files)
SELECT label, count(*) AS docs, count(*) / (SELECT count(*) FROM docs) AS share FROM docs GROUP BY label
UNION ALL
SELECT NULL, count(*), 1.0 FROM docs
"""

LABEL_INDEX_SQL = """
WITH docs AS (SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS label FROM corpus_files)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index, docs
FROM (SELECT label, count(*) AS docs FROM docs GROUP BY label)
"""

KEYED_FILES_SQL = """
WITH named AS (
  SELECT path, content, modification_time, regexp_extract(path, '[^/]*$') AS name,
         regexp_extract(path, '/id=([0-9]+)/[^/]*$', 1) AS folder_id
  FROM prediction_inbox
), stems AS (
  SELECT *, CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\\.[^.]*$', 1) ELSE name END AS stem
  FROM named
)
SELECT path,
       TRY_CAST(CASE WHEN folder_id <> '' THEN folder_id WHEN regexp_full_match(stem, '[0-9]+') THEN stem END AS BIGINT) AS id,
       content AS text, modification_time
FROM stems
WHERE NOT (starts_with(name, '_') OR starts_with(name, '.'))
  AND TRY_CAST(CASE WHEN folder_id <> '' THEN folder_id WHEN regexp_full_match(stem, '[0-9]+') THEN stem END AS BIGINT) IS NOT NULL
"""

LATEST_PREDICTION_PER_ARTICLE_SQL = """
WITH files AS (""" + KEYED_FILES_SQL + """),
labelled AS (
  SELECT id, path, modification_time, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS label FROM files
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modification_time DESC, path DESC) AS rn
  FROM labelled WHERE label <> ''
)
SELECT id, label AS classifiedcategory, path FROM ranked
WHERE rn = 1 AND id IN (SELECT id FROM articles)
"""

ARTICLES_NAMED_BY_FILES_SQL = """
WITH files AS (""" + KEYED_FILES_SQL + """)
SELECT id, title, link, articletext FROM articles WHERE id IN (SELECT id FROM files)
"""

STORE_ISSUES_SQL = """
WITH a AS (
  SELECT *,
         count(*) OVER (PARTITION BY link) AS n_link,
         count(*) OVER (PARTITION BY hashoflink) AS n_hash,
         count(*) OVER (PARTITION BY hashoflink, link) AS n_same
  FROM articles
)
SELECT id, 'duplicate_link' AS issue, n_link - 1 AS detail FROM a WHERE n_link > 1
UNION ALL SELECT id, 'hash_collision', n_hash - n_same FROM a WHERE n_hash > n_same
UNION ALL SELECT id, 'blank_text', 0 FROM a WHERE articletext IS NULL OR regexp_full_match(articletext, '\\s*')
UNION ALL SELECT id, 'not_crawled', 0 FROM a WHERE crawled IS NULL OR NOT crawled
UNION ALL SELECT id, 'no_crawl_time', 0 FROM a WHERE crawleddatetime IS NULL
"""
