"""Stored steps."""

from __future__ import annotations

import time

from newsframe.llm.corpus import store_step


def shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def test_stored_steps_free_their_shuffle_files(spark):
    before = shuffle_files(spark)
    stored = store_step(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "test")
    for _ in range(50):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert stored.count() == 7
