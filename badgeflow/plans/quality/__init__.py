"""Data-quality jobs: checked and cleaned sessions, timesheets from them, and checks of the stored summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.operators import quality, repair, report, rollups, sessions as ops
from badgeflow.operators.sizing import partitions_for
from badgeflow.runtime import scratch_path
from badgeflow.sources import session_store
from badgeflow.sources.tables import read_table


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keys on which the stored summary and that of all sessions differ."""
    stored = report.repair_summary_layout(read_table(spark, root, "office_summary"))
    sessions = read_table(spark, root, "office_sessions")
    return repair.reconciled_summary(stored, rollups.time_in_office_summary(sessions, DEFAULT_TZ), partitions_for(stored, sessions))


def session_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of suspect session rows per check."""
    return ops.session_quality_report(
        read_table(spark, root, "office_sessions"), read_table(spark, root, "employees"), DEFAULT_TZ
    )


def duplicate_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session rows delivered more than once."""
    return ops.duplicate_sessions(read_table(spark, root, "office_sessions"))


def sessions_outside_employment(spark: SparkSession, root: str) -> DataFrame:
    """Sessions before joining or after leaving."""
    return ops.sessions_outside_employment(
        read_table(spark, root, "office_sessions"), read_table(spark, root, "employees"), DEFAULT_TZ
    )


def summary_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored week and month totals that disagree with their day rows."""
    return quality.summary_consistency_check(report.repair_summary_layout(read_table(spark, root, "office_summary")))


def stale_expected_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose stored typical arrival differs between rows."""
    return quality.stale_expected_arrival(read_table(spark, root, "office_summary"))
