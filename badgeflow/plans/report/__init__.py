"""Report jobs: the stored summary's grains and reports, per-window reports and calendars.

``office_summary`` is stored in the legacy layout (the first-login second in
``timeinoffice``, the duration in ``firstlogintime``); jobs that need durations
repair the layout first. Report windows come from ``report_periods``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.operators import report, rollups
from badgeflow.operators.sessions import drop_incomplete_sessions
from badgeflow.sources.tables import read_table


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "office_summary")


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return report.repair_summary_layout(_stored(spark, root))


def summary_grain(spark: SparkSession, root: str) -> DataFrame:
    """Each stored summary row with its grain."""
    return report.summary_grain(_stored(spark, root))


def repair_summary_layout(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary with each column holding what its name says."""
    return _repaired(spark, root)


def days_present(spark: SparkSession, root: str) -> DataFrame:
    """Day rows per employee in the stored summary."""
    return report.days_present(_repaired(spark, root))


def days_absent(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays missed in the legacy report window."""
    return report.days_absent(_repaired(spark, root))


def days_absent_compat(spark: SparkSession, root: str) -> DataFrame:
    """Absences as the legacy report counted them."""
    return report.days_absent_compat(_repaired(spark, root))


def average_weekly_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean time in office per stored week row."""
    return report.average_weekly_time(_repaired(spark, root))


def average_monthly_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean time in office per stored month row."""
    return report.average_monthly_time(_repaired(spark, root))


def employee_report(spark: SparkSession, root: str) -> DataFrame:
    """The employee report over the stored summary for the legacy window."""
    return report.employee_report(_repaired(spark, root))


def employee_report_compat(spark: SparkSession, root: str) -> DataFrame:
    """The employee report exactly as the legacy job computed it."""
    return report.employee_report_compat(_stored(spark, root))


def _days(spark: SparkSession, root: str) -> DataFrame:
    return rollups.day_rollup(read_table(spark, root, "office_sessions"), DEFAULT_TZ)


def employee_report_from_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions straight to the report for the legacy window."""
    return report.employee_report_from_days(_days(spark, root))


def report_all_periods(spark: SparkSession, root: str) -> DataFrame:
    """The report for every configured window."""
    return report.report_all_periods(_days(spark, root), read_table(spark, root, "report_periods"))


def roster_absence_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Absences per roster employee and window within employment."""
    attended = (
        drop_incomplete_sessions(read_table(spark, root, "office_sessions"))
        .select(F.col("empId").alias("empid"), cal.local_day("loginTime", DEFAULT_TZ).alias("day"))
        .distinct()
    )
    return report.roster_absence_by_period(
        attended, read_table(spark, root, "employees"), read_table(spark, root, "report_periods")
    )


def _periods(spark: SparkSession, root: str) -> DataFrame:
    return report.parse_periods(read_table(spark, root, "report_periods"))


def weekday_count(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays in each window, ends included."""
    return _periods(spark, root).select("period_id", cal.weekday_count("start", "end").alias("weekdays"))


def weekday_count_compat(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays in each window as the legacy helper counted them."""
    return _periods(spark, root).select("period_id", cal.weekday_count_compat("start", "end").alias("weekdays"))


def expand_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """One row per weekday of each window."""
    return report.period_weekdays(read_table(spark, root, "report_periods"))


def expand_weekdays_compat(spark: SparkSession, root: str) -> DataFrame:
    """Each window's weekday calendar as the legacy helper built it."""
    p = _periods(spark, root).select(
        "period_id", cal.roll_to_weekday("start").alias("s"), cal.roll_to_weekday("end").alias("e")
    )
    days = p.select("period_id", "s", F.explode(cal.weekdays_between("s", "e")).alias("day"))
    return days.where(F.col("day") > F.col("s")).select("period_id", "day")


def absence_spells(spark: SparkSession, root: str, start: str = "2016-10-01", end: str = "2018-01-14") -> DataFrame:
    """Every unbroken absence of each roster employee in the period, with its first and last day."""
    return report.absence_spells(read_table(spark, root, "office_sessions"), read_table(spark, root, "employees"), start, end)
