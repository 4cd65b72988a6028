"""Reports over more windows than one block holds."""

from __future__ import annotations

from badgeflow.operators.report import report_all_periods, roster_absence_by_period


def test_windows_in_blocks_give_the_same_rows(spark):
    days = spark.sql("select '1' empid, date'2017-01-02' day, 60L timeinoffice union all select '1', date'2017-01-04', 30L union all select '2', date'2017-01-03', 10L")
    staff = spark.sql("select '1' empid, date'2017-01-01' joined_on, cast(null as date) left_on union all select '3', date'2017-01-03', date'2017-01-05'")
    periods = spark.range(1, 41).selectExpr("id period_id", "'w' label", "'2017-01-02' start_day", "cast(date_add(date'2017-01-02', cast(id % 5 as int)) as string) end_day")
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole = rows(report_all_periods(days, periods))
    assert len(whole) == 80
    assert rows(report_all_periods(days, periods, max_periods=15)) == whole
    attended = days.select("empid", "day")
    assert rows(roster_absence_by_period(attended, staff, periods, max_periods=15)) == rows(roster_absence_by_period(attended, staff, periods))
