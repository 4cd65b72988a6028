"""Attendance analytics jobs: head counts, lateness, trends, rankings and patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.operators import patterns, rollups, trends
from badgeflow.sources.tables import read_table


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "office_sessions")


def _days(spark: SparkSession, root: str) -> DataFrame:
    return rollups.day_rollup(_sessions(spark, root), DEFAULT_TZ)


def daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employees and sessions per local day."""
    return trends.daily_headcount(_sessions(spark, root), DEFAULT_TZ)


def approx_daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct employees per local day."""
    return trends.approx_daily_headcount(_sessions(spark, root), DEFAULT_TZ)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Days with a first login more than 15 minutes after the typical arrival."""
    return trends.late_arrivals(_days(spark, root))


def weekly_change(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals next to the previous week's."""
    return trends.weekly_change(_days(spark, root))


def rolling_7day_time(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day time on every login day."""
    return trends.rolling_7day_time(_days(spark, root))


def top_employees_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Ten employees with the most time per month."""
    return trends.top_employees_per_month(_days(spark, root))


def attendance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive attended weekdays."""
    return trends.attendance_streaks(_days(spark, root))


def team_daily_time(spark: SparkSession, root: str) -> DataFrame:
    """Time and head count per team and local day."""
    return trends.team_daily_time(_days(spark, root), read_table(spark, root, "employees"))


def arrival_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Employee-days by weekday and hour of first login."""
    return trends.arrival_heatmap(_days(spark, root))


def approx_expected_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Typical arrival from an approximate median."""
    return trends.approx_expected_arrival(_days(spark, root))


def approx_arrival_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each team's first logins."""
    return trends.approx_arrival_quantiles(_days(spark, root), read_table(spark, root, "employees"))


def daily_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-employee least-squares trend of daily time."""
    return trends.daily_time_trend(_days(spark, root))


def arrival_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Employees clustered by arrival time, daily hours and night and weekend work."""
    return patterns.arrival_clusters(_days(spark, root))


def absence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast absent weekdays in the month after the last login day in the data; none without sessions."""
    days = _days(spark, root)
    last_day = days.agg(F.max("day").alias("d")).first()["d"]
    employees = read_table(spark, root, "employees")
    start, end = patterns.next_month_window(last_day or dt.date(1970, 1, 1))
    return patterns.absence_forecast(days, employees if last_day else employees.limit(0), start, end)
