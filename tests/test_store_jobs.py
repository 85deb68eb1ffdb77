"""Jobs that judge the store and the classifiers: replayed passes and held-out documents.

Labels and predictions of the second test are made up for it.
"""

import hashlib
from collections import Counter

from newsframe.operators.articles import printed_links
from newsframe.plans.classification import classifier_holdout_accuracy, confusion, read_labelled_folders
from newsframe.plans.ingestion import _run, count_changed_rows, ingest_pass_replay, migrate_legacy_store
from newsframe.session import run_folder
from newsframe.sources.store import compact, current_version
from newsframe.sources.tables import SCHEMAS, read_table

LINK_UPDATE = "id long, links array<struct<type:string,entity:string,url:string>>, wikilinks string"


def test_a_second_pass_changes_nothing(spark, sf0001, data_root):
    for folder in (sf0001, f"{data_root}/odd"):
        stored = read_table(spark, folder, "articles").count()
        first, second = sorted(ingest_pass_replay(spark, folder).collect())
        assert first.inserted == first.changed_rows > 0 and first.store_rows == second.store_rows == stored + first.inserted
        assert second.inserted == second.changed_rows == 0 and second.skipped == second.items - second.not_saved
        assert (second.items, second.not_saved) == (first.items, first.not_saved)


def test_changed_rows_tell_null_from_blank(spark):
    def version(rows):
        return spark.createDataFrame([tuple(r.get(n) for n in SCHEMAS["articles"].names) for r in rows], SCHEMAS["articles"])

    before = version([{"id": 1, "title": "a"}, {"id": 2, "wikilinks": ""}, {"id": 3}, {"id": 4}])
    after = version([{"id": 1, "title": "a"}, {"id": 2}, {"id": 3, "title": "b"}, {"id": 5}])
    assert count_changed_rows(before, after) == 4 and count_changed_rows(after, after) == 0


def test_confusion_has_every_pair(spark):
    rows = [("a", "a", "b"), ("a", "b", "b"), ("b", "b", "b")]
    predicted = spark.createDataFrame(rows, "label string, naive_bayes string, forest string")
    labels = spark.createDataFrame([("a",), ("b",), ("c",)], "label string")
    got = {(r.label, r.predicted): tuple(r)[2:] for r in confusion(labels, predicted).collect()}
    sizes, bayes, forest = Counter(r[0] for r in rows), Counter(r[:2] for r in rows), Counter((r[0], r[2]) for r in rows)
    assert got == {(x, y): (sizes[x], bayes[x, y], forest[x, y], 2 / 3, 1 / 3) for x in "abc" for y in "abc"}


def test_held_out_documents_of_the_stored_corpus(spark, sf0001):
    held = Counter(
        r.label for r in read_labelled_folders(spark, sf0001).collect() if int(hashlib.md5(r.path.encode()).hexdigest()[:8], 16) % 5 == 0
    )
    rows = classifier_holdout_accuracy(spark, sf0001).collect()
    assert {r.label: r.held_out for r in rows if r.held_out} == dict(held)
    for label in {r.label for r in rows}:
        mine = [r for r in rows if r.label == label]
        assert sum(r.naive_bayes for r in mine) == sum(r.forest for r in mine) == held[label]
    right = sum(r.naive_bayes for r in rows if r.label == r.predicted)
    assert {r.naive_bayes_accuracy for r in rows} == {right / sum(held.values())}


def test_compaction_keeps_every_column(spark, sf0001, data_root, tmp_path):
    for number, folder in enumerate((sf0001, f"{data_root}/odd")):
        store, _ = _run(spark, folder, "compaction-test")
        ids = [row.id for row in store.articles().select("id").orderBy("id").limit(3).collect()]
        store.update_categories(spark.createDataFrame([(ids[0], "World"), (ids[1], "")], "id long, classifiedcategory string"), 2)
        store.update_links(spark.createDataFrame([(ids[2], [("PERSON", "Ada", "u")], "u,Ada")], LINK_UPDATE), 2)
        root = f"{tmp_path}/{number}"
        first = compact(store, root)
        assert count_changed_rows(store.articles(), first.articles()) == 0
        assert first.articles().count() == store.stored_rows().count()
        linked = {row.id: row.links for row in first.dated_articles().where("links is not null").collect()}
        assert [tuple(link) for link in linked[ids[2]]] == [("PERSON", "Ada", "u")]

        first.update_categories(spark.createDataFrame([(ids[0], "Sports")], "id long, classifiedcategory string"), 3)
        second = compact(first, root)
        assert current_version(spark, root).location == second.location != first.location
        assert count_changed_rows(first.articles(), second.articles()) == 0 and count_changed_rows(store.articles(), second.articles()) == 1
        assert {row.id: row.links for row in second.dated_articles().where("links is not null").collect()} == linked


def test_a_crawl_date_reads_its_own_folder(spark, sf0001):
    compacted = compact(_run(spark, sf0001, "compaction-test")[0], run_folder(spark, "compaction-test"))
    rows = compacted.dated_articles()
    day = rows.agg({"crawl_date": "max"}).first()[0]
    files = {row.file for row in rows.where(rows.crawl_date == day).select("_metadata.file_path").toDF("file").distinct().collect()}
    assert files and all(f"crawl_date={day}" in file for file in files)
    assert {row.crawleddatetime.date() for row in rows.where(rows.crawl_date == day).collect()} == {day}


def test_an_unfinished_version_is_not_opened(spark, sf0001):
    root = run_folder(spark, "compaction-test")
    done = compact(_run(spark, sf0001, "compaction-test")[0], root)
    done.base().limit(1).write.parquet(f"{root}/version-2-unfinished/base")
    assert current_version(spark, root).location == done.location


def test_legacy_rows_get_typed_columns(spark, sf0001, data_root):
    both = [("Ada Vale", "https://e.example/?curid=5"), ("Oslo, again", "https://e.example/?curid=7")]
    printed = {
        "'https://e.example/?curid=5,Ada Vale', 'https://e.example/?curid=7,Oslo'": [both[0], ("Oslo", both[1][1])],
        "u'https://e.example/?curid=5,Ada Vale', u\"https://e.example/?curid=5,Ada Vale\"": [both[0], both[0]],
        "https://e.example/?curid=5,Ada Vale', https://e.example/?curid=7,O'Neil''": [both[0], ("O'Neil'", both[1][1])],
        "url,one,two": [("one,two", "url")], "'nothing here'": [], " ": [], "": None, None: None,
    }
    rows = spark.createDataFrame([(text,) for text in printed], "printout string")
    for text, links in rows.select("printout", printed_links(rows.printout)).collect():
        assert (None if links is None else [tuple(link) for link in links]) == (None if not text else [(None, *link) for link in printed[text]])

    for folder in (sf0001, f"{data_root}/odd"):
        legacy = {row.id: row for row in read_table(spark, folder, "articles").collect()}
        migrated = migrate_legacy_store(spark, folder).collect()
        assert len(migrated) == len(legacy)
        for row in migrated:
            old = legacy[row.id]
            assert row.link == old.link and row.hashoflink == int(hashlib.md5(old.link.encode()).hexdigest()[:15], 16)
            assert (row.links is None) == (not old.wikilinks)
