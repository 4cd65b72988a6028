"""Consistency checks on the stored summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators.report import DAY_SHAPE, grain_of


def summary_consistency_check(summary: DataFrame) -> DataFrame:
    """Distinct stored week and month rows whose total differs from their days' total.

    ``summary`` is in the intended layout (``timeinoffice`` is the duration).
    Each distinct day row is credited to its month key and month-split week
    key; a period with no day rows has a day total of 0.
    """
    rows = summary.select("empid", "date", "timeinoffice", "firstlogintime", "expectedtimeinoffice").distinct()
    day = cal.parse_day("date")
    day_rows = rows.where(F.col("date").rlike(DAY_SHAPE)).select(
        "empid", day.alias("_day"), F.col("timeinoffice").alias("_t")
    ).where(F.col("_day").isNotNull())
    credited = day_rows.select(
        "empid",
        F.explode(F.array(cal.week_key("_day"), cal.month_key("_day"))).alias("date"),
        "_t",
    )
    day_totals = credited.groupBy("empid", "date").agg(F.sum("_t").cast("long").alias("day_total"))
    periods = rows.where(grain_of("date").isin("week", "month")).select(
        "empid", "date", F.col("timeinoffice").alias("stored_total")
    )
    checked = periods.join(day_totals, ["empid", "date"], "left").withColumn(
        "day_total", F.coalesce(F.col("day_total"), F.lit(0).cast("long"))
    )
    difference = F.col("stored_total") - F.col("day_total")
    return checked.where(difference != 0).select(
        "empid", "date", "stored_total", "day_total", difference.alias("difference")
    )


def stale_expected_arrival(summary: DataFrame) -> DataFrame:
    """Employees with more than one distinct non-null typical arrival across their rows."""
    return (
        summary.where(F.col("expectedtimeinoffice").isNotNull())
        .groupBy("empid")
        .agg(
            F.countDistinct("expectedtimeinoffice").alias("values"),
            F.min("expectedtimeinoffice").alias("lowest"),
            F.max("expectedtimeinoffice").alias("highest"),
        )
        .where(F.col("values") > 1)
    )
