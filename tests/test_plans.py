"""Physical plans of the main jobs: one scan of the sessions, no Python, pushed filters."""

from __future__ import annotations

import re

import pytest

from badgeflow.operators import report as operators
from badgeflow.plans import report, summary, trends
from badgeflow.schemas import SUMMARY


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan, table):
    return len(re.findall(rf"FileScan parquet[^\n]*{table}\.parquet", plan)) + len(
        re.findall(rf"Location: InMemoryFileIndex[^\n]*{table}\.parquet", plan)
    )


@pytest.mark.parametrize(
    "job",
    [summary.time_in_office_summary, summary.time_in_office_summary_compat, summary.period_rollup,
     report.employee_report_from_sessions, report.report_all_periods, trends.late_arrivals],
)
def test_session_jobs_scan_once_and_stay_in_the_jvm(spark, tables_root, job):
    plan = physical(job(spark, tables_root))
    assert plan.count("office_sessions.parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(empId), IsNotNull(loginTime), IsNotNull(logoutTime)]" in plan
    # Session-derived rows are shuffled at most twice: by (employee, day), then by employee.
    assert len(re.findall(r"Exchange hashpartitioning\(empid#", plan)) <= 2
    assert "SinglePartition" not in plan


def test_summary_reads_only_the_three_columns(spark, tables_root):
    plan = physical(summary.time_in_office_summary(spark, tables_root))
    assert "ReadSchema: struct<empId:string,loginTime:bigint,logoutTime:bigint>" in plan
    assert "Join" not in plan


def test_stored_summary_report_shuffles_once_per_level(spark, tables_root):
    plan = physical(report.employee_report(spark, tables_root))
    assert plan.count("office_summary.parquet") == 1
    assert plan.count("Exchange") == 2


def test_reports_tell_only_the_days_of_their_window_apart(spark):
    stored = [
        ("1", "2016-11-01", 5, 0, 0), ("1", "2016-11-01", 6, 0, 0), ("1", "2016-11-02", None, 0, 0), ("1", "2016-11-05", 1, 0, 0), ("1", "2017-01-02", 1, 0, 0),
        ("1", "2016-11m 45w", 10, 0, 0), ("1", "2016-11m 45w", 20, 0, 0), ("1", "2016-11m 46w", None, 0, 0), ("1", "2016-11m", 7, 0, 0), ("1", None, 99, 0, 0), ("1", "?", 99, 0, 0),
        (None, "2016-11-03", 5, 0, 0), (None, "2016-11m 45w", None, 0, 0), (None, "2016-11m", 4, 0, 0), ("2", "2016-11-03", 5, 0, 0), ("3", "2016-11m", 5, 0, 0),
    ]
    stats = operators.report_stats(spark.createDataFrame(stored, SUMMARY), "2016-11-01", "2016-11-05")
    assert sorted(map(tuple, stats.collect()), key=str) == [
        ("1", 5, 2, 3, 1, 15.0, 7.0), ("2", 1, 1, None, None, None, None), ("3", 0, 0, None, 1, None, 5.0), (None, 1, 1, 1, 1, None, 4.0),
    ]
    assert not re.search(r"hashpartitioning\(empid#\d+, date#", physical(stats))
