"""Working patterns and absence forecasts from attendance history.

Both start from the day rollup (one row per employee and local day), so the
per-employee features are plain aggregates; clustering uses Spark ML's
distributed k-means, and the forecast is a per-employee rate applied to the
next window's workdays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators import rollups

FEATURES = ["arrival_hour", "daily_hours", "night_share", "weekend_share"]


def employee_features(days: DataFrame) -> DataFrame:
    """Per employee: typical arrival hour, mean daily hours, share of night and weekend days.

    A night day is one whose first login is before 06:00 or from 18:00 on.
    """
    arrivals = F.array_sort(F.collect_set(F.when(F.col("firstlogintime") != 0, F.col("firstlogintime"))))
    stats = days.groupBy("empid").agg(
        rollups.distinct_median(arrivals).alias("expectedtimeinoffice"),
        F.avg(F.col("timeinoffice") / 3600.0).alias("daily_hours"),
        F.avg(((F.col("firstlogintime") < 6 * 3600) | (F.col("firstlogintime") >= 18 * 3600)).cast("double")).alias(
            "night_share"
        ),
        F.avg((~cal.is_weekday("day")).cast("double")).alias("weekend_share"),
        F.count(F.lit(1)).alias("days"),
    )
    return stats.select(
        "empid",
        (F.coalesce(F.col("expectedtimeinoffice"), F.lit(0)) / 3600.0).alias("arrival_hour"),
        "daily_hours",
        "night_share",
        "weekend_share",
        "days",
    )


def arrival_clusters(days: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster employees by arrival time, daily hours and night/weekend shares.

    Features are standardised, then grouped with k-means (``k`` clusters,
    fixed seed). Returns ``empid, cluster`` and the features.
    """
    feats = employee_features(days).where(F.col("daily_hours").isNotNull())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("empid", F.col("cluster").cast("int"), *FEATURES, "days")


def next_month_window(last_day: dt.date) -> tuple[dt.date, dt.date]:
    """The calendar month after ``last_day``."""
    first = (last_day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    return first, last


def absence_forecast(
    days: DataFrame,
    employees: DataFrame,
    window_start: dt.date,
    window_end: dt.date,
    recent_days: int = 56,
    recent_weight: float = 0.7,
) -> DataFrame:
    """Expected absent weekdays per employee in ``[window_start, window_end]``.

    The attendance rate is attended weekdays over employed weekdays, blended
    from the last ``recent_days`` before the window and the whole history up to
    it. Who was not employed on any weekday before the window gets the rate of
    the whole office. Forecast absences = workdays in the window within employment
    x (1 - rate). Employees with no employed weekday in the window are left out.
    """
    ws, we = F.lit(window_start), F.lit(window_end)
    recent_from = F.lit(window_start - dt.timedelta(days=recent_days))
    roster = employees.select("empid", "joined_on", "left_on").where(F.col("empid").isNotNull())
    employed = (F.col("day") >= F.col("joined_on")) & (F.col("left_on").isNull() | (F.col("day") <= F.col("left_on")))
    counted = cal.is_weekday("day") & (F.col("day") < ws) & employed
    # One aggregate over the day rows (met with the roster) gives the first
    # attended day and both attendance counts.
    counts = (
        days.join(roster, "empid", "inner")
        .groupBy("empid")
        .agg(
            F.min("day").alias("_first"),
            F.count(F.when(counted, F.lit(1))).alias("_att_all"),
            F.count(F.when(counted & (F.col("day") >= recent_from), F.lit(1))).alias("_att_recent"),
        )
    )
    history_end = F.date_sub(ws, 1)

    def employed_weekdays(lo, hi):
        upper = F.when(F.col("left_on").isNull(), hi).otherwise(F.least(hi, F.col("left_on")))
        return cal.weekday_count(F.greatest(lo, F.col("joined_on")), upper).cast("double")

    base = roster.join(counts, "empid", "left")
    history_start = F.coalesce(F.greatest(F.col("_first"), F.col("joined_on")), F.col("joined_on"))
    attended, possible = F.coalesce(F.col("_att_all"), F.lit(0)).cast("double"), employed_weekdays(history_start, history_end)
    rate_all = F.try_divide(attended, possible)
    office_rate = base.agg(F.try_divide(F.sum(attended), F.sum(possible))).scalar()
    rate_recent = F.try_divide(
        F.coalesce(F.col("_att_recent"), F.lit(0)).cast("double"),
        employed_weekdays(F.greatest(recent_from, history_start), history_end),
    )
    blended = F.when(rate_recent.isNull(), rate_all).otherwise(
        F.lit(recent_weight) * rate_recent + F.lit(1 - recent_weight) * F.coalesce(rate_all, rate_recent)
    )
    rate = F.least(F.lit(1.0), F.coalesce(blended, office_rate, F.lit(0.0)))
    workdays = employed_weekdays(ws, we)
    return (
        base.select(
            "empid",
            ws.alias("window_start"),
            we.alias("window_end"),
            workdays.cast("long").alias("workdays"),
            rate.alias("attendance_rate"),
        )
        .where(F.col("workdays") > 0)
        .withColumn("expected_absent", F.col("workdays") * (1 - F.col("attendance_rate")))
        .withColumn("forecast_absent", F.round("expected_absent").cast("long"))
    )
