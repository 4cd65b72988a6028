"""Attendance trends and session rows on a small made-up week, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from badgeflow.operators import rollups, trends
from badgeflow.operators.report import days_present
from badgeflow.operators.sessions import session_durations
from badgeflow.schemas import SESSIONS

TZ = "Asia/Kolkata"
BASE = 1477938600  # Tuesday 2016-11-01 00:00 local
HOUR, DAY = 3600, 86400


def day(n: int) -> dt.date:
    return dt.date(2016, 11, n)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [str(x) for x in r])


@pytest.fixture(scope="module")
def sessions(spark):
    """a comes on Thursday, Friday, Monday and the Monday after; b once at midnight; one row is open."""
    at = lambda n, hour, hours: (BASE + (n - 1) * DAY + hour * HOUR, BASE + (n - 1) * DAY + (hour + hours) * HOUR)
    data = [("a", *at(3, 9, 2)), ("a", *at(3, 12, 1)), ("a", *at(4, 9, 4)), ("a", *at(7, 10, 5)), ("a", *at(14, 11, 6))]
    return spark.createDataFrame([*data, ("b", *at(3, 0, 8)), ("b", BASE, None)], SESSIONS)


@pytest.fixture(scope="module")
def days(sessions):
    return rollups.day_rollup(sessions, TZ)


def test_headcount(sessions):
    assert rows(trends.daily_headcount(sessions, TZ)) == [(day(3), 2, 3), (day(4), 1, 1), (day(7), 1, 1), (day(14), 1, 1)]
    assert rows(trends.approx_daily_headcount(sessions, TZ)) == [(day(3), 2), (day(4), 1), (day(7), 1), (day(14), 1)]


def test_lateness_against_the_typical_arrival(days):
    # a's distinct first logins are 9, 10 and 11 o'clock; b only came at midnight and has none.
    assert rows(trends.late_arrivals(days)) == [("a", day(14), 11 * HOUR, 10 * HOUR, HOUR)]
    assert rows(trends.approx_expected_arrival(days)) == [("a", 10 * HOUR)]


def test_weeks_and_rolling_time(days):
    week = lambda n: dt.date(2016, 10, 30) + dt.timedelta(weeks=n)
    assert rows(trends.weekly_change(days)) == [
        ("a", week(0), 7 * HOUR, None, None), ("a", week(1), 5 * HOUR, 7 * HOUR, -2 * HOUR), ("a", week(2), 6 * HOUR, 5 * HOUR, HOUR), ("b", week(0), 8 * HOUR, None, None),
    ]
    # Seven days end on the 14th: the 7th is no longer one of them.
    assert rows(trends.rolling_7day_time(days)) == [
        ("a", day(3), 3 * HOUR), ("a", day(4), 7 * HOUR), ("a", day(7), 12 * HOUR), ("a", day(14), 6 * HOUR), ("b", day(3), 8 * HOUR),
    ]


def test_streaks_run_over_the_weekend(days):
    assert rows(trends.attendance_streaks(days)) == [("a", 3, day(3), day(7)), ("b", 1, day(3), day(3))]


def test_ranking_breaks_ties_by_id(spark):
    days = spark.createDataFrame([(e, day(1), t) for e, t in (("c", 5), ("a", 5), ("b", 9), ("d", 1))], "empid string, day date, timeinoffice long")
    assert rows(trends.top_employees_per_month(days, k=2)) == [("2016-11", 1, "b", 9), ("2016-11", 2, "a", 5)]


def test_teams(spark, days):
    roster = spark.createDataFrame([("a", "red"), ("b", None), ("c", "blue")], "empid string, team string")
    on_third = trends.team_daily_time(days, roster).where("date = '2016-11-03'")
    assert rows(on_third) == [(None, day(3), 8 * HOUR, 1), ("red", day(3), 3 * HOUR, 1)]
    assert {r.team: (r.p10, r.p50, r.p90) for r in trends.approx_arrival_quantiles(days, roster).collect()} == {"red": (9 * HOUR, 9 * HOUR, 11 * HOUR), None: (0, 0, 0)}


def test_heatmap_and_trend(spark, days):
    assert rows(trends.arrival_heatmap(days)) == [(1, 10, 1), (1, 11, 1), (4, 0, 1), (4, 9, 1), (5, 9, 1)]
    steady = spark.createDataFrame([("a", day(n), 100 + 10 * n) for n in (1, 2, 5)] + [("b", day(1), 7)], "empid string, day date, timeinoffice long")
    found = {r.empid: r for r in trends.daily_time_trend(steady).collect()}
    assert found["a"].slope == pytest.approx(10) and found["b"].slope is None and (found["a"].days, found["b"].days) == (3, 1)


def test_sorted_arrivals_and_stacked_periods(sessions, days):
    assert rows(rollups.sorted_arrivals(days)) == [("a", 0, 0), ("a", 1, 9 * HOUR), ("a", 2, 10 * HOUR), ("a", 3, 11 * HOUR), ("b", 0, 0)]
    assert rows(rollups.stack_periods(sessions.where("empId = 'b'"), TZ)) == [
        ("b", "2016-11-03", "day", 8 * HOUR, 0), ("b", "2016-11m", "month", 8 * HOUR, 0), ("b", "2016-11m 45w", "week", 8 * HOUR, 0),
    ]


def test_durations_and_days_present(spark, sessions, days):
    assert rows(session_durations(sessions.where("empId = 'b'"))) == [("b", BASE, None, None), ("b", BASE + 2 * DAY, BASE + 2 * DAY + 8 * HOUR, 8 * HOUR)]
    assert rows(days_present(rollups.summary_from_days(days))) == [("a", 4), ("b", 1)]


@pytest.mark.parametrize("job", [trends.late_arrivals, trends.weekly_change, trends.rolling_7day_time, trends.top_employees_per_month, trends.attendance_streaks, trends.arrival_heatmap, trends.daily_time_trend])
def test_no_days_give_no_rows(days, job):
    assert job(days.where("false")).count() == 0
