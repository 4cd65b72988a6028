"""Cleaned sessions, timesheets, absences, retention and summary repair, with expected rows worked out by hand.

Ids, names and instants are made up for the tests. The office is five and a half hours ahead of UTC.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from badgeflow.operators import cleaning, repair

SESSIONS = "empId string, loginTime long, logoutTime long"
ROSTER = "empid string, joined_on date, left_on date"


def at(text: str) -> int:
    """The instant of a local time ``yyyy-MM-dd HH:mm``."""
    return int((dt.datetime.fromisoformat(text) - dt.datetime(1970, 1, 1)).total_seconds()) - 19_800


def roster(spark, *people):
    return spark.createDataFrame([(p, dt.date(2017, 1, 1), None) if isinstance(p, str) else p for p in people], ROSTER)


@pytest.fixture()
def judged(spark):
    sessions = [
        ("42", 10, 20), (" 042 ", 10, 20), ("42", 10, 20), ("42", 10, 10),  # one person, mistyped once
        ("7", 1, 2), ("07", 1, 2), ("007", 1, 2),  # 7 and 07 are two people, so 007 is nobody
        ("0", 1, 2), ("", 1, 2), ("00", 1, 2), ("9", 5, 1), (None, 1, 2), ("9", None, 2), ("42", 3, None),
    ]
    return cleaning.judge_sessions(spark.createDataFrame(sessions, SESSIONS), roster(spark, "42", "7", "07", "0"))


def test_timesheets_equal_counting_seconds(spark):
    rng = random.Random(3)
    start = at("2017-03-29 00:00")
    data = [(rng.choice("ab"), s, s + rng.randint(1, 200)) for s in (start + rng.randrange(0, 5 * 86_400, 50) for _ in range(1_500))]
    seconds = {(e, s) for e, a, b in data for s in range(a, b)}
    expected: dict = {}
    for employee, s in seconds:
        day = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s + 19_800)
        cell = expected.setdefault((employee, f"{day:%Y-%m}m"), [0, 0])
        cell[0] += 1
        cell[1] += day.weekday() > 4
    cut = [piece for e, a, b in data for m in [rng.randint(a, b)] for piece in ((e, a, m), (e, m, b))]
    for sessions in (data, cut, data + data):
        found = cleaning.monthly_timesheet(spark.createDataFrame(sessions, SESSIONS)).collect()
        assert {(r.empid, r.month): [r.timeinoffice, r.weekendtime] for r in found} == expected


def test_timesheets_with_equal_starts_and_null_fields(spark):
    nine, ten, noon = (at(f"2017-03-30 {t}") for t in ("09:00", "10:00", "12:00"))
    sessions = [("1", nine, noon), ("1", nine, ten), ("1", nine, ten), ("1", ten, noon), (None, nine, ten), (None, nine, noon), ("1", None, noon), ("1", nine, None)]
    found = cleaning.monthly_timesheet(spark.createDataFrame(sessions, SESSIONS)).collect()
    assert {tuple(r) for r in found} == {("1", "2017-03m", 1, 3 * 3600, 0), (None, "2017-03m", 1, 3 * 3600, 0)}
    assert cleaning.monthly_timesheet(spark.createDataFrame([], SESSIONS)).count() == 0


def test_timesheets_shuffle_the_pieces_of_sessions_once(spark):
    sheets = cleaning.monthly_timesheet(spark.createDataFrame([("1", 1, 2)], SESSIONS))
    # Besides, only the sums per month are shuffled.
    assert sheets._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
