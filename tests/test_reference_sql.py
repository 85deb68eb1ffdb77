"""Jobs whose result plain SQL can state are compared with DuckDB on the
sf0.01 tables and on the small tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from newsframe.plans import classification as c
from newsframe.plans import ingestion as i
from tests.conftest import assert_same_rows

CASES = [
    (c.filter_pending, c.PENDING_ARTICLES_SQL),
    (c.newest_pending_for_classification, c.NEWEST_PENDING_FOR_CLASSIFICATION_SQL),
    (c.newest_pending_for_linking, c.NEWEST_PENDING_FOR_LINKING_SQL),
    (c.gate_short_articles, c.SHORT_ARTICLES_SQL),
    (c.daily_articles_by_category, c.DAILY_ARTICLES_BY_CATEGORY_SQL),
    (c.corpus_counts, c.CORPUS_COUNTS_SQL),
    (c.index_labels, c.LABEL_INDEX_SQL),
    (c.read_keyed_files, c.KEYED_FILES_SQL),
    (c.load_prediction_files, c.LATEST_PREDICTION_PER_ARTICLE_SQL),
    (c.lookup_articles_by_id, c.ARTICLES_NAMED_BY_FILES_SQL),
    (c.validate_article_store, c.STORE_ISSUES_SQL),
    (i.read_feed_registry, i.FEED_REGISTRY_SQL),
    (i.latest_page_per_url, i.LATEST_PAGE_PER_URL_SQL),
    (i.retried_page_fetches, i.RETRIED_PAGE_FETCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), folder)
    assert_same_rows(job(spark, path), sql, path)
