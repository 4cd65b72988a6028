"""Jobs over the session table: durations, calendar tags, period totals and the summary.

Each job reads ``office_sessions`` (badge login/logout pairs, epoch seconds)
from ``root`` and interprets instants in the offices' zone, Asia/Kolkata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.operators import rollups, sessions as ops
from badgeflow.sources.tables import read_table


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "office_sessions")


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every session row with its unvalidated length in seconds."""
    return ops.session_durations(_sessions(spark, root))


def drop_incomplete_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session rows that have all three fields."""
    return ops.drop_incomplete_sessions(_sessions(spark, root))


def session_calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sessions tagged with local day, week key, month key and login second of day."""
    return ops.session_calendar_keys(_sessions(spark, root), DEFAULT_TZ)


def session_calendar_keys_compat(spark: SparkSession, root: str) -> DataFrame:
    """Sessions tagged with the legacy week-based week and month keys."""
    return ops.session_calendar_keys_compat(_sessions(spark, root), DEFAULT_TZ)


def arrival_second_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Local login texts of the sessions parsed back into seconds of the day."""
    texts = ops.login_text(_sessions(spark, root), DEFAULT_TZ)
    return ops.arrival_second_from_text(texts).select("empId", "text", "second_of_day")


def stack_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each kept session fanned out to its day, week and month keys."""
    return rollups.stack_periods(_sessions(spark, root), DEFAULT_TZ)


def _days(spark: SparkSession, root: str) -> DataFrame:
    return rollups.day_rollup(_sessions(spark, root), DEFAULT_TZ)


def daily_time(spark: SparkSession, root: str) -> DataFrame:
    """Total time in office per employee and local day."""
    return rollups.daily_time(_days(spark, root))


def first_login(spark: SparkSession, root: str) -> DataFrame:
    """First login second of each employee's local day."""
    return rollups.first_login(_days(spark, root))


def weekly_time(spark: SparkSession, root: str) -> DataFrame:
    """Totals per employee and month-split week."""
    return rollups.weekly_time(_days(spark, root))


def weekly_time_compat(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals keyed with the legacy week-based year."""
    return rollups.weekly_time(_days(spark, root), compat=True)


def monthly_time(spark: SparkSession, root: str) -> DataFrame:
    """Totals per employee and calendar month."""
    return rollups.monthly_time(_days(spark, root))


def monthly_time_compat(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals keyed with the legacy week-based year."""
    return rollups.monthly_time(_days(spark, root), compat=True)


def period_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Day, week and month totals with daily first logins."""
    return rollups.period_rollup(_days(spark, root))


def expected_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's typical arrival (median of distinct non-midnight first logins)."""
    return rollups.expected_arrival(_days(spark, root))


def sorted_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's arrival list, one row per position."""
    return rollups.sorted_arrivals(_days(spark, root))


def time_in_office_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary of all sessions, in the intended layout."""
    return rollups.time_in_office_summary(_sessions(spark, root), DEFAULT_TZ)


def time_in_office_summary_compat(spark: SparkSession, root: str) -> DataFrame:
    """The summary as the legacy job wrote it."""
    return rollups.time_in_office_summary(_sessions(spark, root), DEFAULT_TZ, compat=True)
