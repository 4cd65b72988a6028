"""Edge cases of the summary rules: medians, midnight logins, odd sessions, empty input."""

from __future__ import annotations

import datetime as dt

from badgeflow.operators import report, rollups, sessions as ops

TZ = "Asia/Kolkata"
SCHEMA = "empId string, loginTime long, logoutTime long"


def at(day: str, second: int) -> int:
    """Epoch second of ``second`` seconds after local midnight of ``day``."""
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86400 - 19800 + second


def expected_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.empid: r.expectedtimeinoffice for r in rollups.expected_arrival(rollups.day_rollup(df, TZ)).collect()}


def test_median_counts_repeated_first_logins_once(spark):
    rows = [("e", at(f"2016-11-0{i}", s), at(f"2016-11-0{i}", s) + 60) for i, s in enumerate([100, 100, 100, 401], 1)]
    assert expected_of(spark, rows) == {"e": 250}


def test_median_skips_midnight_first_logins(spark):
    rows = [("e", at(f"2016-11-0{i}", s), at(f"2016-11-0{i}", s) + 60) for i, s in enumerate([0, 100, 300], 1)]
    assert expected_of(spark, rows) == {"e": 200}


def test_midnight_only_employee_keeps_rows_with_null_arrival(spark):
    rows = [("guard", at("2016-11-01", 0), at("2016-11-01", 3600)), ("guard", at("2016-11-02", 0), at("2016-11-02", 60))]
    summary = rollups.time_in_office_summary(spark.createDataFrame(rows, SCHEMA), TZ).collect()
    assert len(summary) == 2 + 1 + 1  # two days, one week, one month
    assert all(r.expectedtimeinoffice is None for r in summary)


def test_overnight_session_counts_on_login_day(spark):
    rows = [("n", at("2016-11-01", 23 * 3600), at("2016-11-02", 3600))]
    got = {r.date: r.timeinoffice for r in rollups.daily_time(rollups.day_rollup(spark.createDataFrame(rows, SCHEMA), TZ)).collect()}
    assert got == {"2016-11-01": 7200}


def test_repeated_session_counts_twice_and_negative_subtracts(spark):
    s = at("2016-11-01", 36000)
    rows = [("e", s, s + 100), ("e", s, s + 100), ("e", s + 500, s + 400)]
    got = rollups.daily_time(rollups.day_rollup(spark.createDataFrame(rows, SCHEMA), TZ)).collect()
    assert [(r.date, r.timeinoffice) for r in got] == [("2016-11-01", 100)]


def test_incomplete_rows_are_dropped(spark):
    rows = [("e", at("2016-11-01", 100), None), (None, 1, 2), ("e", None, 5), ("e", at("2016-11-01", 200), at("2016-11-01", 300))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ops.drop_incomplete_sessions(df).count() == 1
    assert rollups.time_in_office_summary(df, TZ).count() == 3


def test_empty_input_gives_no_rows_and_full_schema(spark):
    empty = spark.createDataFrame([], SCHEMA)
    out = rollups.time_in_office_summary(empty, TZ)
    assert out.count() == 0
    assert out.columns == ["empid", "date", "timeinoffice", "firstlogintime", "expectedtimeinoffice"]
    assert report.employee_report(out).count() == 0


def test_employee_with_day_rows_only_is_not_reported(spark):
    summary = spark.createDataFrame(
        [("d", "2016-11-01", 100, 3600, 100), ("w", "2016-11-01", 100, 3600, 100), ("w", "2016-11m 45w", 3600, 0, 100), ("w", "2016-11m", 3600, 0, 100)],
        "empid string, date string, timeinoffice long, firstlogintime long, expectedtimeinoffice long",
    )
    assert [r.empid for r in report.employee_report(summary).collect()] == ["w"]


def test_absences_present_every_day(spark):
    start = dt.date(2016, 10, 20)
    rows = []
    for i in range(16):
        d = start + dt.timedelta(days=i)
        rows.append(("all", d.isoformat(), 3600, 36000, 36000))
    rows += [("all", "2016-10m 43w", 3600, 0, 36000), ("all", "2016-10m", 3600, 0, 36000)]
    summary = spark.createDataFrame(rows, "empid string, date string, timeinoffice long, firstlogintime long, expectedtimeinoffice long")
    assert report.days_absent(summary).first().empabsent == 0
    assert report.days_absent_compat(summary).first().empabsent == 12 - 16


def test_summary_grain_by_shape(spark):
    df = spark.createDataFrame(
        [("e", "2016-11-02"), ("e", "2016-11m 45w"), ("e", "2016-11m"), ("e", "2016-11M"), ("e", "2016-11m 45W"), ("e", "x")],
        "empid string, date string",
    )
    assert [r.grain for r in report.summary_grain(df).collect()] == ["day", "week", "month", None, None, None]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"e{i % 7}", at("2016-11-01", 0) + i * 3917, at("2016-11-01", 0) + i * 3917 + 5000) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = {tuple(r) for r in rollups.time_in_office_summary(df, TZ).collect()}
    b = {tuple(r) for r in rollups.time_in_office_summary(df.repartition(7), TZ).collect()}
    assert a == b
