"""Calendar keys, weekday counts and text parsing, including year ends and weekends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal

KOLKATA = "Asia/Kolkata"


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_keys_of_a_known_instant(spark):
    df = spark.createDataFrame([(1478110779,)], "x long")
    lt = cal.local_time("x", KOLKATA)
    row = df.select(
        cal.day_key(lt.cast("date")).alias("d"),
        cal.month_key(lt.cast("date")).alias("m"),
        cal.week_key(lt.cast("date")).alias("w"),
        cal.second_of_day(lt).alias("s"),
    ).first()
    assert (row.d, row.m, row.w, row.s) == ("2016-11-02", "2016-11m", "2016-11m 45w", 85779)


@pytest.mark.parametrize(
    "day, default, compat",
    [
        ("2024-12-29", "2024-12m 53w", "2025-12m 1w"),
        ("2016-01-01", "2016-01m 1w", "2016-01m 1w"),
        ("2016-01-03", "2016-01m 2w", "2016-01m 2w"),
        ("2016-10-31", "2016-10m 45w", "2016-10m 45w"),
        ("2016-11-01", "2016-11m 45w", "2016-11m 45w"),
        ("2017-12-31", "2017-12m 53w", "2018-12m 1w"),
    ],
)
def test_week_keys(spark, day, default, compat):
    d = F.col("d")
    assert one(spark, cal.week_key(d), dt.date.fromisoformat(day), "d date") == default
    assert one(spark, cal.week_key(d, compat=True), dt.date.fromisoformat(day), "d date") == compat


def test_compat_month_key_merges_late_december(spark):
    assert one(spark, cal.month_key(F.col("d"), compat=True), dt.date(2024, 12, 29), "d date") == "2025-12m"
    assert one(spark, cal.month_key(F.col("d")), dt.date(2024, 12, 29), "d date") == "2024-12m"


@pytest.mark.parametrize(
    "start, end, default, compat",
    [
        ("2016-11-01", "2016-11-03", 3, 3),
        ("2016-10-20", "2016-11-04", 12, 12),
        ("2016-11-04", "2016-11-06", 1, 2),
        ("2017-03-10", "2017-03-01", 0, 1),
        ("2017-05-07", "2017-05-07", 0, 1),
        ("2017-05-08", "2017-05-08", 1, 1),
    ],
)
def test_weekday_counts(spark, start, end, default, compat):
    df = spark.createDataFrame([(dt.date.fromisoformat(start), dt.date.fromisoformat(end))], "a date, b date")
    row = df.select(cal.weekday_count("a", "b").alias("n"), cal.weekday_count_compat("a", "b").alias("c")).first()
    assert (row.n, row.c) == (default, compat)


def test_weekday_count_matches_day_by_day(spark):
    base = dt.date(2015, 12, 20)
    pairs = [(base + dt.timedelta(days=i), base + dt.timedelta(days=i + j)) for i in range(0, 30, 3) for j in range(-3, 20)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", cal.weekday_count("a", "b").alias("n")).collect()
    for r in got:
        expected = sum(1 for k in range((r.b - r.a).days + 1) if (r.a + dt.timedelta(days=k)).weekday() < 5)
        assert r.n == expected, (r.a, r.b)


def test_weekdays_between_and_business_index(spark):
    df = spark.createDataFrame([(dt.date(2016, 11, 3), dt.date(2016, 11, 8))], "a date, b date")
    days = df.select(cal.weekdays_between("a", "b").alias("x")).first().x
    assert days == [dt.date(2016, 11, 3), dt.date(2016, 11, 4), dt.date(2016, 11, 7), dt.date(2016, 11, 8)]
    idx = spark.createDataFrame([(d,) for d in days], "d date").select(cal.business_day_index("d").alias("i"))
    values = sorted(r.i for r in idx.collect())
    assert values == list(range(values[0], values[0] + 4))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2016-11-02 02:12:33", 7953),
        ("2016-11-02", None),
        ("2016-11-02 25:00:00", None),
        ("2016-02-30 10:00:00", None),
        ("not a time", None),
        ("2016-11-02T02:12:33", None),
        (None, None),
    ],
)
def test_second_of_day_from_text(spark, text, expected):
    assert one(spark, cal.second_of_day_from_text(F.col("t")), text, "t string") == expected


def test_local_day_ignores_session_zone(spark):
    # 2016-11-01 18:40 UTC is already 2 November in Kolkata.
    assert one(spark, cal.local_day(F.col("x"), KOLKATA), 1478025600 + 18 * 3600 + 2400, "x long") == dt.date(2016, 11, 2)
