"""Size checks: what may be broadcast, and how many partitions rows need.

A table is broadcast only after counting it: configuration tables (report
windows, their weekday calendars) are small by nature, but a count makes the
bound explicit. Over the bound the table is left to the planner, which then
shuffles both sides (or, with adaptive execution, broadcasts only when the
measured size allows).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TooLargeToBroadcast(ValueError):
    """A table that must be broadcast has more rows than the caller allows."""


def broadcast_if_small(df: DataFrame, max_rows: int, required: bool = False) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows; otherwise ``df`` unchanged.

    With ``required`` an oversized table raises instead, for joins whose other
    strategy would be a shuffle of a product.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    if required:
        raise TooLargeToBroadcast(f"table has more than {max_rows} rows")
    return df


def partitions_for(*tables: DataFrame, each: int = 500_000) -> int:
    """Partitions of about ``each`` rows of all ``tables``, and at least one per core, so that tasks don't grow with them."""
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-sum(t.count() for t in tables) // each))


@contextmanager
def shuffled_to(spark: SparkSession, partitions: int) -> Iterator[None]:
    """What is run within it shuffles for joins and aggregates to at least so many partitions.

    Unlike after a ``repartition``, aggregates still combine rows before they are shuffled.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), partitions))
    try:
        yield
    finally:
        spark.conf.set(name, before)
