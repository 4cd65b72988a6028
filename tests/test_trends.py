"""Trend jobs on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from badgeflow.operators import patterns
from badgeflow.plans import trends
from badgeflow.schemas import SESSIONS

ROSTER = "empid string, joined_on date, left_on date"


def test_absence_forecast_for_old_and_new_employees(spark):
    start = dt.date(2018, 1, 1)
    january = [d for d in (start + dt.timedelta(days=i) for i in range(31)) if d.weekday() < 5]
    days = spark.createDataFrame([("always", d) for d in january] + [("half", d) for d in january[::2]], "empid string, day date")
    window = dt.date(2018, 2, 1), dt.date(2018, 2, 28)
    roster = [("always", start, None), ("half", start, None), ("new", window[0], None), ("gone", start, start)]
    got = patterns.absence_forecast(days, spark.createDataFrame(roster[:3], ROSTER), *window).collect()
    # 20 weekdays in the window; 23 and 12 of 23 attended before it, so 35 of 46 in the whole office.
    assert {(r.empid, r.workdays, r.forecast_absent) for r in got} == {("always", 20, 0), ("half", 20, 10), ("new", 20, 5)}
    assert patterns.absence_forecast(days, spark.createDataFrame(roster[3:], ROSTER), *window).count() == 0


def test_absence_forecast_without_sessions(spark, scratch):
    spark.createDataFrame([], SESSIONS).write.parquet(os.path.join(scratch, "office_sessions.parquet"))
    spark.createDataFrame([("e", dt.date(2018, 1, 1), None)], ROSTER).write.parquet(os.path.join(scratch, "employees.parquet"))
    assert trends.absence_forecast(spark, scratch).count() == 0
