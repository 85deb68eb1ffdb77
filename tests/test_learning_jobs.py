"""Retraining the topic model, and learning an entity tagger. All texts are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel

from newsframe.operators import naive_bayes as nb
from newsframe.operators.tagger import tag_sentences, train_tagger
from newsframe.plans.retraining import ModelFolder, retrain
from newsframe.plans.tagging import tagger_report, train_entity_tagger

NOW = datetime(2026, 3, 5, 12)


def test_a_better_model_is_adopted(spark, tmp_path):
    corpus = spark.createDataFrame(
        [("a", "sports", "match goal team"), ("b", "business", "bank share market"), ("c", "politics", "vote law")], "path string, label string, text string")
    rows = [  # the word "rocket" has moved to business since the corpus was made
        (1, "rocket rocket launch", " Business\n", NOW - timedelta(hours=24)), (2, "rocket launch", "business", NOW - timedelta(days=9)),
        (3, "rocket rocket", "business", NOW), (4, "goal team", "SPORTS", NOW - timedelta(hours=23, minutes=59)),
        (5, "rocket", "weather", NOW + timedelta(days=3)), (6, "rocket", None, NOW), (7, "", "sports", NOW - timedelta(days=2)),
        (8, "rocket match", "sports", NOW - timedelta(days=2)),
    ]
    articles = spark.createDataFrame(rows, "id long, articletext string, parentcategory string, crawleddatetime timestamp")
    models = ModelFolder(spark, str(tmp_path))
    models.publish(nb.train_naive_bayes(corpus, doc_key="path"))
    before = models.current()
    got = {r.label: tuple(r)[1:] for r in retrain(models, corpus, articles).collect()}
    assert {label: row[:2] for label, row in got.items()} == {"sports": (2, 1), "business": (2, 1), "politics": (0, 0), None: (4, 2)}
    assert got[None][3] == 2 and got[None][4] == (got[None][3] > got[None][2])
    after = models.current()
    assert (sum(r["docs"] for r in after.labels) == 7) == got[None][4] and sum(r["docs"] for r in before.labels) == 3

    again = retrain(models, corpus, articles).where("label is null").first()
    assert not again.adopted and again.old_correct == again.new_correct == 2


def test_tagger_finds_names_it_has_not_seen(spark, tmp_path):
    def sentences(names, path):
        return [(path, i, [5 * i + at for at in range(5)], ["said", "Mr", name, "in", place], ["O", "O", "PERSON", "O", "LOCATION"]) for i, (name, place) in enumerate(names)]

    schema = "path string, sentence int, positions array<int>, tokens array<string>, gold array<string>"
    known = spark.createDataFrame(sentences([("Abo", "Ria"), ("Cet", "Dov"), ("Eku", "Fam")], "a") + [("a", 9, [45], ["Odd"], ["MISC"])], schema)
    unseen = spark.createDataFrame(sentences([("Gil", "Hov"), ("Abo", "Ria")], "b") + [("b", 7, [], [], [])], schema)
    model = train_tagger(known)
    model.save(f"{tmp_path}/model")
    tagged = [tag_sentences(m, unseen, ["path", "sentence"]) for m in (model, PipelineModel.load(f"{tmp_path}/model"))]
    assert sorted(map(str, tagged[0].collect())) == sorted(map(str, tagged[1].collect()))
    rows = {r.type: tuple(r)[1:] for r in tagger_report(known, tagged[0]).collect()}
    assert rows == {"PERSON": (2, 1, 2, 2, 1, 1.0, 1.0, 1.0), "LOCATION": (2, 1, 2, 2, 1, 1.0, 1.0, 1.0),
                    "MISC": (0, 0, 0, 0, 0, None, None, None), "ALL": (4, 2, 4, 4, 2, 1.0, 1.0, 1.0)}


def test_tagger_on_the_annotated_files(spark, data_root):
    rows = {r.type: r for r in train_entity_tagger(spark, f"{data_root}/sf0.1").collect()}
    overall = rows.pop("ALL")
    for name in ("gold", "new_gold", "predicted", "tp", "new_tp"):
        assert sum(r[name] for r in rows.values()) == overall[name]
    assert overall.new_tp > overall.new_gold / 2
