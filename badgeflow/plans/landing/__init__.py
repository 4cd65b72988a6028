"""Jobs over the landed gate files: parsing, auditing and incremental loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from badgeflow.sources.tables import read_table


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")
