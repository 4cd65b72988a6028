"""Attendance analytics over the day rollup: head counts, lateness, trends, rankings.

Almost everything starts from :func:`badgeflow.operators.rollups.day_rollup`
(one row per employee and local day), so raw sessions are shuffled once and
pre-aggregated; windows are then partitioned by employee over at most one row
per day, and joins with the roster meet one row per (employee, day) instead of
every session of a hot account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators import rollups
from badgeflow.operators.sessions import drop_incomplete_sessions


def daily_headcount(sessions: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Distinct employees and sessions per local login day."""
    per_emp = (
        drop_incomplete_sessions(sessions)
        .groupBy(F.col("empId").alias("empid"), cal.local_day("loginTime", tz).alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_emp.groupBy("date").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("n").cast("long").alias("sessions")
    )


def approx_daily_headcount(sessions: DataFrame, tz: str = cal.DEFAULT_TZ, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per local login day.

    With ``rsd=0.01`` the standard error is 1%, so a 5% miss is a five-sigma
    event; the sketch is merged map-side, so a day's volume never meets in one
    task as raw ids.
    """
    return (
        drop_incomplete_sessions(sessions)
        .groupBy(cal.local_day("loginTime", tz).alias("date"))
        .agg(F.approx_count_distinct("empId", rsd).cast("long").alias("employees"))
    )


def late_arrivals(days: DataFrame, grace_seconds: int = 900) -> DataFrame:
    """Days whose first login came more than ``grace_seconds`` after the typical arrival.

    The typical arrival is a window median over the employee's day rows, so the
    day rows are compared with it in place, without a join back.
    """
    rows = rollups.with_expected_arrival(days)
    late = F.col("firstlogintime") - F.col("expectedtimeinoffice")
    return rows.where(F.col("expectedtimeinoffice").isNotNull() & (late > grace_seconds)).select(
        "empid",
        F.col("day").alias("date"),
        "firstlogintime",
        "expectedtimeinoffice",
        late.cast("long").alias("late_seconds"),
    )


def weekly_change(days: DataFrame) -> DataFrame:
    """Whole Sunday-Saturday week totals next to the previous calendar week's."""
    weeks = days.groupBy("empid", cal.week_start("day").alias("week_start")).agg(
        F.sum("timeinoffice").cast("long").alias("total")
    )
    w = Window.partitionBy("empid").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_total = F.lag("total").over(w)
    is_prev = prev_week == F.date_sub(F.col("week_start"), 7)
    return weeks.select(
        "empid",
        "week_start",
        "total",
        F.when(is_prev, prev_total).alias("previous_total"),
        F.when(is_prev, F.col("total") - prev_total).alias("change"),
    )


def rolling_7day_time(days: DataFrame) -> DataFrame:
    """Per employee and login day, the summed daily totals of the trailing seven local days."""
    w = Window.partitionBy("empid").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return days.select(
        "empid", F.col("day").alias("date"), F.sum("timeinoffice").over(w).cast("long").alias("rolling_7d")
    )


def top_employees_per_month(days: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` employees with the most time in each calendar month.

    Two-phase top-k: employees of a month are first ranked inside ``spread``
    hash slices and only each slice's best ``k`` go on to the per-month
    ranking, so no task holds a whole month's employees.
    """
    month = F.concat(F.year("day").cast("string"), F.lit("-"), F.lpad(F.month("day").cast("string"), 2, "0"))
    monthly = days.groupBy("empid", month.alias("month")).agg(
        F.sum("timeinoffice").cast("long").alias("total")
    )
    order = [F.col("total").desc(), F.col("empid").asc()]
    sliced = monthly.withColumn("_slice", F.pmod(F.xxhash64("empid"), F.lit(spread)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("month", "_slice").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "empid", "total")


def attendance_streaks(days: DataFrame) -> DataFrame:
    """Longest run of consecutive attended weekdays per employee (Friday runs on to Monday).

    Gaps and islands: on distinct attended weekdays, business-day index minus
    row number is constant along a run.
    """
    weekdays = days.where(cal.is_weekday("day")).select("empid", "day")
    idx = cal.business_day_index("day")
    w = Window.partitionBy("empid").orderBy("day")
    runs = (
        weekdays.withColumn("_island", idx - F.row_number().over(w))
        .groupBy("empid", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_s"), F.max("day").alias("_e"))
    )
    best = runs.groupBy("empid").agg(
        F.min_by(F.struct("_len", "_s", "_e"), F.struct(-F.col("_len"), F.col("_s"))).alias("_best")
    )
    return best.select(
        "empid",
        F.col("_best._len").cast("int").alias("longest_streak"),
        F.col("_best._s").alias("streak_start"),
        F.col("_best._e").alias("streak_end"),
    )


def team_daily_time(days: DataFrame, employees: DataFrame) -> DataFrame:
    """Time in office and head count per team and local day (null team is a group)."""
    roster = employees.select("empid", "team").where(F.col("empid").isNotNull())
    return (
        days.join(roster, "empid", "inner")
        .groupBy("team", F.col("day").alias("date"))
        .agg(
            F.sum("timeinoffice").cast("long").alias("timeinoffice"),
            F.count(F.lit(1)).alias("employees"),
        )
    )


def arrival_heatmap(days: DataFrame) -> DataFrame:
    """Employee-days by weekday (1 = Monday .. 7 = Sunday) and hour of the first login."""
    return days.groupBy(
        (F.weekday("day") + 1).cast("int").alias("weekday"),
        F.floor(F.col("firstlogintime") / 3600).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("days"))


def approx_expected_arrival(days: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Typical arrival from an approximate median of distinct non-zero first logins.

    ``percentile_approx`` keeps a mergeable sketch per employee, so very long
    histories are summarised map-side; its rank error is ``1/accuracy``.
    """
    distinct_vals = days.where(F.col("firstlogintime") != 0).select("empid", "firstlogintime").distinct()
    return distinct_vals.groupBy("empid").agg(
        F.percentile_approx("firstlogintime", 0.5, accuracy).cast("long").alias("expectedtimeinoffice")
    )


def approx_arrival_quantiles(days: DataFrame, employees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each team's daily first logins."""
    roster = employees.select("empid", "team").where(F.col("empid").isNotNull())
    q = F.percentile_approx("firstlogintime", [0.1, 0.5, 0.9], accuracy)
    return (
        days.join(roster, "empid", "inner")
        .groupBy("team")
        .agg(q.alias("_q"))
        .select(
            "team",
            F.col("_q")[0].cast("long").alias("p10"),
            F.col("_q")[1].cast("long").alias("p50"),
            F.col("_q")[2].cast("long").alias("p90"),
        )
    )


def daily_time_trend(days: DataFrame) -> DataFrame:
    """Least-squares line of daily time against days since 1970-01-01, per employee."""
    x = F.unix_date("day").cast("double")
    y = F.col("timeinoffice").cast("double")
    fitted = days.groupBy("empid").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
    )
    enough = F.col("days") >= 2
    return fitted.select(
        "empid",
        "days",
        F.when(enough, F.col("_slope")).cast("double").alias("slope"),
        F.when(enough, F.col("_intercept")).cast("double").alias("intercept"),
    )
