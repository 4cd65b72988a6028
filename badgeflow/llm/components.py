"""Connected components of a table of links, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.runtime import checkpoint_root


def _towards_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """One star round on links (a, b) with a > b: neighbours are linked to the least of them.

    Either all neighbours above a node move to the least around it, or those below it do.
    """
    around = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = around.join(least, "a")
    if smaller_only:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for all nodes of links (a, b).

    Alternates two star rounds, each cutting its lineage with a checkpoint, until every
    node hangs on the least of its component. Nothing is gathered in one place but sums.
    Loops and repeated links don't matter; without links the result is empty.
    """
    checkpoint_root(links.sparkSession)
    now = links.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = _towards_least(_towards_least(now, False), True).checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
