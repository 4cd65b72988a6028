"""The summary and report of three employees against published expected values.

Each day below is one session: it starts ``firstlogintime`` seconds after local
(UTC+05:30) midnight and lasts ``timeinoffice`` seconds.
"""

from __future__ import annotations

import datetime as dt

import pytest

from badgeflow.operators import report, rollups

DAYS = [
    ("1", "2016-10-26", 23061, 38758), ("1", "2016-10-27", 23400, 38817), ("1", "2016-10-31", 34105, 33613),
    ("1", "2016-11-01", 26806, 34670), ("1", "2016-11-03", 27829, 34518), ("1", "2016-11-04", 18998, 39317),
    ("2", "2016-10-26", 26997, 37435), ("2", "2016-10-27", 28139, 34590), ("2", "2016-10-28", 24896, 33501),
    ("2", "2016-10-31", 29984, 33164), ("2", "2016-11-01", 27846, 32960), ("2", "2016-11-02", 16188, 42285),
    ("2", "2016-11-03", 31848, 32802), ("2", "2016-11-04", 28374, 35431), ("2", "2016-11-07", 24882, 41019),
    ("3", "2016-10-26", 21322, 42351), ("3", "2016-11-01", 35396, 32710), ("3", "2016-11-03", 22403, 39052),
]

PERIODS = [
    ("1", "2016-10m 44w", 46461), ("1", "2016-10m 45w", 34105), ("1", "2016-11m 45w", 73633),
    ("1", "2016-10m", 80566), ("1", "2016-11m", 73633),
    ("2", "2016-10m 44w", 80032), ("2", "2016-10m 45w", 29984), ("2", "2016-11m 45w", 104256),
    ("2", "2016-11m 46w", 24882), ("2", "2016-10m", 110016), ("2", "2016-11m", 129138),
    ("3", "2016-10m 44w", 21322), ("3", "2016-11m 45w", 57799), ("3", "2016-10m", 21322), ("3", "2016-11m", 57799),
]

EXPECTED_ARRIVAL = {"1": 36714, "2": 34590, "3": 39052}


def sessions_of(spark, days=DAYS):
    rows = []
    for emp, day, spent, first in days:
        midnight = (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86400 - 19800
        rows.append((emp, midnight + first, midnight + first + spent))
    return spark.createDataFrame(rows, "empId string, loginTime long, logoutTime long")


def expected_summary(compat=False):
    rows = [(e, d, t, f) for e, d, t, f in DAYS] + [(e, d, t, 0) for e, d, t in PERIODS]
    out = set()
    for e, d, t, f in rows:
        if compat:
            t, f = f, t
        out.add((e, d, t, f, EXPECTED_ARRIVAL[e]))
    return out


def test_summary_has_33_golden_rows(spark):
    got = rollups.time_in_office_summary(sessions_of(spark), "Asia/Kolkata")
    rows = {tuple(r) for r in got.collect()}
    assert len(rows) == 33 and got.count() == 33
    assert rows == expected_summary()


def test_compat_summary_exchanges_columns(spark):
    got = {tuple(r) for r in rollups.time_in_office_summary(sessions_of(spark), "Asia/Kolkata", compat=True).collect()}
    assert got == expected_summary(compat=True)


def test_layout_repair_is_its_own_inverse(spark):
    stored = rollups.time_in_office_summary(sessions_of(spark), "Asia/Kolkata", compat=True)
    assert {tuple(r) for r in report.repair_summary_layout(stored).collect()} == expected_summary()
    twice = report.repair_summary_layout(report.repair_summary_layout(stored))
    assert {tuple(r) for r in twice.collect()} == {tuple(r) for r in stored.collect()}


def test_report_for_the_legacy_window(spark):
    summary = rollups.time_in_office_summary(sessions_of(spark), "Asia/Kolkata")
    got = {r.empid: r for r in report.employee_report(summary).collect()}
    assert got["1"].empabsent == 6 and got["2"].empabsent == 4 and got["3"].empabsent == 9
    assert got["1"].averagetimeperweek == pytest.approx(154199 / 3)
    assert got["1"].averagetimepermonth == pytest.approx(77099.5)
    assert got["2"].averagetimeperweek == pytest.approx(59788.5)
    assert got["2"].averagetimepermonth == pytest.approx(119577.0)
    assert got["3"].averagetimeperweek == pytest.approx(39560.5)
    assert got["3"].averagetimepermonth == pytest.approx(39560.5)


def test_report_from_sessions_equals_report_from_summary(spark):
    s = sessions_of(spark)
    summary = rollups.time_in_office_summary(s, "Asia/Kolkata")
    a = {tuple(r) for r in report.employee_report(summary).collect()}
    b = {tuple(r) for r in report.employee_report_from_days(rollups.day_rollup(s, "Asia/Kolkata")).collect()}
    assert a == b


def test_compat_report_over_compat_summary(spark):
    stored = rollups.time_in_office_summary(sessions_of(spark), "Asia/Kolkata", compat=True)
    got = {r.empid: tuple(r) for r in report.employee_report_compat(stored).collect()}
    # Week and month rows hold 0 in the stored timeinoffice column, so both averages are 0.
    assert got["1"] == ("1", 6, 0.0, 0.0)
    assert got["2"] == ("2", 3, 0.0, 0.0)
    assert got["3"] == ("3", 9, 0.0, 0.0)


def test_compat_report_of_three_stored_rows(spark):
    stored = spark.createDataFrame(
        [("3", "2016-11-01", 32710, 35396, 39052), ("3", "2016-11m", 0, 57799, 39052), ("3", "2016-11m 45w", 0, 57799, 39052)],
        "empid string, date string, timeinoffice long, firstlogintime long, expectedtimeinoffice long",
    )
    assert [tuple(r) for r in report.employee_report_compat(stored).collect()] == [("3", 11, 0.0, 0.0)]


def test_compat_averages_are_swapped(spark):
    summary = rollups.time_in_office_summary(sessions_of(spark), "Asia/Kolkata")
    # With durations in timeinoffice, the legacy report shows its swap of the two averages.
    got = {r.empid: r for r in report.employee_report_compat(summary).collect()}
    assert got["2"].averagetimeperweek == pytest.approx(119577.0)
    assert got["2"].averagetimepermonth == pytest.approx(59788.5)


def test_totals_agree_across_grains(spark):
    days = rollups.day_rollup(sessions_of(spark), "Asia/Kolkata")
    rollup = rollups.period_rollup(days)
    by_grain = {}
    for r in rollup.collect():
        grain = "day" if r.date.count("-") == 2 else ("week" if r.date.endswith("w") else "month")
        by_grain.setdefault((r.empid, grain), 0)
        by_grain[(r.empid, grain)] += r.timeinoffice
    for emp in EXPECTED_ARRIVAL:
        assert by_grain[(emp, "day")] == by_grain[(emp, "week")] == by_grain[(emp, "month")]
