"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Holds all columns that an operator needn't see.
REST = "other_columns"


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns of a table, and all others in one, so that their names can't clash with new ones."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(*others, F.lit(0).alias("end_of_columns")).alias(REST))


def unpacked(rows: DataFrame, columns: list[str], *needed: str) -> DataFrame:
    """The columns of a table that was packed, in their order and without those added since."""
    return rows.select(*(F.col(c) if c in needed else F.col(f"{REST}.`{c}`") for c in columns))
