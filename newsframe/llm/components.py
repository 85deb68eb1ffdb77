"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsframe.llm.corpus import store_step


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Component of every linked id: ``id``, ``component`` (its smallest id).

    ``links`` has two id columns, ``a`` and ``b``; direction, repeats and loops
    don't matter, and links with a null end are ignored. Ids without a link to
    another id don't appear. No links give no rows.

    Large-star and small-star steps alternate: each id's greater neighbours,
    then its smaller ones, are hung below the smallest id it knows. The links
    become stars around each component's smallest id within a few rounds. Every
    round is written to the shared folder, and only a yes or no comes back to
    the driver.
    """
    down = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
        .distinct()
    )
    down = store_step(down, job)
    while not _is_stars(down):
        both = down.union(down.select("low", "id"))
        lowest = both.groupBy("id").agg(F.min("low").alias("lowest"))
        large = (
            both.join(lowest, "id").where("low > id")
            .select(F.col("low").alias("id"), F.least("id", "lowest").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("id").agg(F.min("low").alias("lowest"))
        hung = large.join(lowest, "id").where("low != lowest").select(F.col("low").alias("id"), F.col("lowest").alias("low"))
        down = store_step(hung.union(lowest).distinct(), job)
    return down.select("id", F.col("low").alias("component"))


def _is_stars(down: DataFrame) -> bool:
    """Whether every id hangs below one other id that hangs below none."""
    ends = down.select("id", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        down.select("low", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return roles.where("below > 1 or (below = 1 and above = 1)").isEmpty()
