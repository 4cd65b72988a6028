"""Checking the stored summary against the sessions, and repairing it where those are gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators.rollups import summary_from_days
from badgeflow.schemas import SUMMARY_KEY


def rebuilt_summary(stored: DataFrame) -> DataFrame:
    """The summary worked out anew from the day rows of a stored one (intended layout).

    Of several rows for one day the one with the most time in office counts, then the earliest
    first login. Stored weeks, months and keys that are no real day play no part.
    """
    days = stored.select("empid", cal.parse_day("date").alias("day"), "timeinoffice", "firstlogintime").where("day is not null")
    best = F.max(F.struct("timeinoffice", (-F.col("firstlogintime")).alias("early"))).alias("best")
    kept = days.groupBy("empid", "day").agg(best)
    return summary_from_days(kept.select("empid", "day", F.col("best.timeinoffice"), (-F.col("best.early")).alias("firstlogintime")))


def reconciled_summary(stored: DataFrame, new: DataFrame, partitions: int | None = None) -> DataFrame:
    """Keys on which a stored and a new summary differ, with both sides' values.

    ``status`` is ``only_new``, ``only_stored``, ``ambiguous`` (the key's stored rows differ from one another) or
    ``changed``. A value that the key's stored rows don't have in common is null. Exact repeats and the
    typical arrival play no part. Both sides meet in one aggregate, in ``partitions`` if given (see
    :func:`~badgeflow.operators.sizing.partitions_for`), so that tasks don't grow with the tables.
    """
    side = lambda rows, is_new: rows.select(*SUMMARY_KEY, "timeinoffice", "firstlogintime", F.lit(is_new).alias("is_new"))
    old = lambda value: F.when(~F.col("is_new"), value)
    # A null counts as a value of its own; the flag beside a value tells it from the rows of the other side.
    value = lambda name: F.struct(F.col(name).isNull().alias("missing"), F.col(name).alias("value"))
    columns = {"time": "timeinoffice", "first": "firstlogintime"}
    rows = side(stored, False).unionByName(side(new, True))
    both = (rows.repartition(partitions, *SUMMARY_KEY) if partitions else rows).groupBy(*SUMMARY_KEY).agg(
        F.count_if(~F.col("is_new")).alias("n_stored"),
        F.count_if("is_new").alias("n_new"),
        *(f(old(value(c))).alias(f"{k}_{n}") for k, c in columns.items() for n, f in (("least", F.min), ("most", F.max))),
        *(F.max(F.when(F.col("is_new"), F.col(c))).alias(f"new_{k}") for k, c in columns.items()),
    )
    common: dict[str, Column] = {k: F.col(f"{k}_least").eqNullSafe(F.col(f"{k}_most")) for k in columns}
    both = both.withColumns({f"stored_{k}": F.when(common[k], F.col(f"{k}_least.value")) for k in columns})
    same = F.col("stored_time").eqNullSafe(F.col("new_time")) & F.col("stored_first").eqNullSafe(F.col("new_first"))
    status = (
        F.when(F.col("n_stored") == 0, "only_new").when(F.col("n_new") == 0, "only_stored")
        .when(~(common["time"] & common["first"]), "ambiguous").when(~same, "changed")
    )
    return both.withColumn("status", status).where("status is not null").select(
        *SUMMARY_KEY, "status", "stored_time", "stored_first", "new_time", "new_first"
    )
