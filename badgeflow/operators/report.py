"""Employee reports: days attended and absent, mean weekly and monthly time.

Reports read a summary table whose ``date`` column mixes three grains told
apart by the shape of the key. All per-employee figures come from one
``groupBy`` with conditional aggregates over a pre-aggregate that keeps only the
days of the report window apart. All other rows of an employee are combined before the
shuffle, and distinct-day counting needs no separate distinct aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators import rollups
from badgeflow.operators.sizing import TooLargeToBroadcast, broadcast_if_small

# The report window the legacy job used.
LEGACY_PERIOD = ("2016-10-20", "2016-11-04")

DAY_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
WEEK_SHAPE = r"^\d{4}-\d{2}m \d+w$"
MONTH_SHAPE = r"^\d{4}-\d{2}m$"


def grain_of(date_key: str | Column = "date") -> Column:
    """``'day'``, ``'week'`` or ``'month'`` from the shape of a period key; null otherwise."""
    k = F.col(date_key) if isinstance(date_key, str) else date_key
    return (
        F.when(k.rlike(DAY_SHAPE), F.lit("day"))
        .when(k.rlike(WEEK_SHAPE), F.lit("week"))
        .when(k.rlike(MONTH_SHAPE), F.lit("month"))
    )


def summary_grain(summary: DataFrame) -> DataFrame:
    """Every stored row as ``empid, date, grain``."""
    return summary.select("empid", "date", grain_of("date").alias("grain"))


def day_rows(summary: DataFrame) -> DataFrame:
    """Summary rows whose key is a day (``yyyy-MM-dd``)."""
    return summary.where(F.col("date").rlike(DAY_SHAPE))


def week_rows(summary: DataFrame) -> DataFrame:
    """Summary rows whose key is a week (``yyyy-MMm Ww``)."""
    return summary.where(F.col("date").rlike(WEEK_SHAPE))


def month_rows(summary: DataFrame) -> DataFrame:
    """Summary rows whose key is a month (``yyyy-MMm``)."""
    return summary.where(F.col("date").rlike(MONTH_SHAPE))


def report_layout(report_rows: DataFrame, compat: bool = False) -> DataFrame:
    """The four report columns; ``compat`` exchanges the two averages as the legacy job did."""
    if not compat:
        return report_rows.select("empid", "empabsent", "averagetimeperweek", "averagetimepermonth")
    return report_rows.select(
        "empid",
        "empabsent",
        F.col("averagetimepermonth").alias("averagetimeperweek"),
        F.col("averagetimeperweek").alias("averagetimepermonth"),
    )


def repair_summary_layout(stored: DataFrame) -> DataFrame:
    """Undo the legacy exchange of ``timeinoffice`` and ``firstlogintime`` on every row."""
    return rollups.summary_layout(stored, compat=True)


def _lit_date(day: str | dt.date) -> Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def report_stats(
    summary: DataFrame,
    start: str | dt.date = LEGACY_PERIOD[0],
    end: str | dt.date = LEGACY_PERIOD[1],
    day_test: Column | None = None,
) -> DataFrame:
    """Per employee: day rows, distinct attended weekdays in ``[start, end]``, and
    the week and month duration sums and row counts of an intended-layout summary."""
    day_test = F.col("date").rlike(DAY_SHAPE) if day_test is None else day_test
    s, e = _lit_date(start), _lit_date(end)
    day = cal.parse_day("date")
    is_day = F.col("_grain") == "day"
    in_window = is_day & day.isNotNull() & (day >= s) & (day <= e) & cal.is_weekday(day)
    # Only days in the window must be told apart; an employee's other rows are summed before they are shuffled.
    by_day = (
        summary.withColumn("_grain", F.when(day_test, F.lit("day")).otherwise(grain_of("date")))
        .groupBy("empid", F.when(in_window, F.col("date")).alias("_window_day"))
        .agg(
            F.count(F.when(is_day, 1)).alias("_days"),
            *[F.sum(F.when(F.col("_grain") == g, 1)).alias(f"_{g}_rows") for g in ("week", "month")],
            *[F.sum(F.when(F.col("_grain") == g, F.col("timeinoffice"))).alias(f"_{g}_total") for g in ("week", "month")],
            *[F.sum(F.when((F.col("_grain") == g) & F.col("timeinoffice").isNotNull(), 1)).alias(f"_{g}_counted") for g in ("week", "month")],
        )
    )
    mean = lambda g: F.sum(f"_{g}_total") / F.sum(f"_{g}_counted")
    return by_day.groupBy("empid").agg(
        F.sum("_days").alias("day_rows"),
        F.count("_window_day").alias("days_in_window"),
        F.sum("_week_rows").alias("week_rows"),
        F.sum("_month_rows").alias("month_rows"),
        mean("week").alias("averagetimeperweek"),
        mean("month").alias("averagetimepermonth"),
    )


def days_present(summary: DataFrame) -> DataFrame:
    """Number of day rows per employee (repeats included), for employees with any."""
    return (
        report_stats(summary)
        .where(F.col("day_rows") > 0)
        .select("empid", F.col("day_rows").alias("dayspresent"))
    )


def days_absent(summary: DataFrame, start=LEGACY_PERIOD[0], end=LEGACY_PERIOD[1]) -> DataFrame:
    """Weekdays in ``[start, end]`` minus the distinct weekdays attended within it."""
    total = cal.weekday_count(_lit_date(start), _lit_date(end)).cast("long")
    return (
        report_stats(summary, start, end)
        .where(F.col("day_rows") > 0)
        .select("empid", (total - F.col("days_in_window")).alias("empabsent"))
    )


def days_absent_compat(summary: DataFrame, start=LEGACY_PERIOD[0], end=LEGACY_PERIOD[1]) -> DataFrame:
    """The legacy count: its weekday count of the window minus every day row, any date."""
    total = cal.weekday_count_compat(_lit_date(start), _lit_date(end)).cast("long")
    return (
        report_stats(summary, start, end)
        .where(F.col("day_rows") > 0)
        .select("empid", (total - F.col("day_rows")).alias("empabsent"))
    )


def average_weekly_time(summary: DataFrame) -> DataFrame:
    """Mean duration over each employee's week rows (a month-split week counts twice)."""
    return (
        report_stats(summary)
        .where(F.col("week_rows") > 0)
        .select("empid", F.col("averagetimeperweek").cast("double"))
    )


def average_monthly_time(summary: DataFrame) -> DataFrame:
    """Mean duration over each employee's month rows."""
    return (
        report_stats(summary)
        .where(F.col("month_rows") > 0)
        .select("empid", F.col("averagetimepermonth").cast("double"))
    )


def _has_all_grains() -> Column:
    return (F.col("day_rows") > 0) & (F.col("week_rows") > 0) & (F.col("month_rows") > 0)


def employee_report(summary: DataFrame, start=LEGACY_PERIOD[0], end=LEGACY_PERIOD[1]) -> DataFrame:
    """One row per employee with day, week and month rows: weekdays absent in the
    window and mean weekly and monthly time, from an intended-layout summary."""
    total = cal.weekday_count(_lit_date(start), _lit_date(end)).cast("long")
    return (
        report_stats(summary, start, end)
        .where(_has_all_grains())
        .select(
            "empid",
            (total - F.col("days_in_window")).alias("empabsent"),
            F.col("averagetimeperweek").cast("double"),
            F.col("averagetimepermonth").cast("double"),
        )
    )


def employee_report_compat(stored: DataFrame, start=LEGACY_PERIOD[0], end=LEGACY_PERIOD[1]) -> DataFrame:
    """The report as the legacy job computed it over a stored (legacy-layout) summary.

    A day is any key with two hyphens; absences are the legacy weekday count
    minus every day row; the weekly average is taken over month rows and the
    monthly one over week rows, of the stored ``timeinoffice`` column.
    """
    total = cal.weekday_count_compat(_lit_date(start), _lit_date(end)).cast("long")
    stats = report_stats(stored, start, end, day_test=F.col("date").like("%-%-%"))
    rows = stats.where(_has_all_grains()).select(
        "empid",
        (total - F.col("day_rows")).alias("empabsent"),
        F.col("averagetimeperweek").cast("double"),
        F.col("averagetimepermonth").cast("double"),
    )
    return report_layout(rows, compat=True)


# --- reports straight from sessions ---------------------------------------


def employee_report_from_days(days: DataFrame, start=LEGACY_PERIOD[0], end=LEGACY_PERIOD[1]) -> DataFrame:
    """The report computed from a day rollup of sessions for one window.

    The mean of an employee's week totals is their total time over their
    number of week keys (the totals partition the days), and likewise for
    months, so one aggregate per employee gives the whole report.
    """
    s, e = _lit_date(start), _lit_date(end)
    in_window = (F.col("day") >= s) & (F.col("day") <= e) & cal.is_weekday("day")
    total = cal.weekday_count(s, e).cast("long")
    # Two hash aggregates: per week key (time and attended days), then per
    # employee, where distinct weeks are rows and months are week-key prefixes.
    per_week = days.groupBy("empid", cal.week_key("day").alias("week")).agg(
        F.sum("timeinoffice").alias("t"), F.count(F.when(in_window, F.lit(1))).alias("att")
    )
    stats = per_week.groupBy("empid").agg(
        F.sum("att").alias("att"),
        F.sum("t").alias("_total"),
        F.count(F.lit(1)).alias("_weeks"),
        F.size(F.collect_set(F.substring("week", 1, 8))).alias("_months"),
    )
    return stats.select(
        "empid",
        (total - F.col("att")).cast("long").alias("empabsent"),
        (F.col("_total") / F.col("_weeks")).cast("double").alias("averagetimeperweek"),
        (F.col("_total") / F.col("_months")).cast("double").alias("averagetimepermonth"),
    )


def parse_periods(periods: DataFrame) -> DataFrame:
    """``period_id, start, end`` dates from ``yyyy-MM-dd`` text columns."""
    return periods.select(
        "period_id",
        cal.parse_day("start_day").alias("start"),
        cal.parse_day("end_day").alias("end"),
    )


def period_weekdays(periods: DataFrame) -> DataFrame:
    """One row per ``(period_id, day)`` for each weekday of each period (inclusive)."""
    p = parse_periods(periods)
    return p.select("period_id", F.explode(cal.weekdays_between("start", "end")).alias("day"))


def _in_blocks(periods: DataFrame, max_periods: int, one) -> DataFrame:
    """``one`` applied to all report windows, or to blocks of them if there are more than ``max_periods``."""
    count = periods.count()
    if count <= max_periods:
        return one(periods)
    blocks = -(-2 * count // max_periods)
    block = F.pmod(F.xxhash64("period_id", "start_day", "end_day"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [one(periods.where(block == k)) for k in range(blocks)])


def report_all_periods(days: DataFrame, periods: DataFrame, max_periods: int = 10_000) -> DataFrame:
    """The report for all windows; more than ``max_periods`` are taken in blocks."""
    return _in_blocks(periods, max_periods, lambda some: _report_periods(days, some, max_periods))


def _report_periods(days: DataFrame, periods: DataFrame, max_periods: int) -> DataFrame:
    """The report for every configured window at once: one row per (period, employee).

    Day rows, partitioned once by employee, find their windows through a
    broadcast join with the windows' weekday calendar. One hash aggregate per
    (employee, window) counts attended weekdays and, for the entry without a
    window, the employee's total time and distinct week and month keys. A
    second aggregate per employee (no further shuffle) emits one row for every
    window from the window table: configuration of tens of rows, size-checked
    and inlined. Windows without attendance are therefore reported too. One
    scan of the sessions, two shuffles.
    """
    windows, table = _window_table(periods, max_periods)
    if not windows:
        return days.sparkSession.createDataFrame(
            [], "period_id bigint, empid string, empabsent bigint, averagetimeperweek double, averagetimepermonth double"
        )
    # Each calendar day of any window, with the windows it belongs to: a table
    # bounded by the configuration, size-checked, met by a broadcast hash join
    # that keeps the employee partitioning of the day rows.
    day_windows = period_weekdays(periods).groupBy("day").agg(F.collect_list("period_id").alias("_hits"))
    matched = days.join(broadcast_if_small(day_windows, max_periods * 400), "day", "left")
    # Every day row stands once for its employee's totals (window null) and
    # once for each window it falls in.
    hits = F.coalesce(F.col("_hits"), F.array().cast("array<bigint>"))
    fanned = matched.select(
        "empid",
        "timeinoffice",
        cal.week_key("day").alias("week"),
        F.explode(F.concat(F.array(F.lit(None).cast("long")), hits)).alias("period_id"),
    )
    overall = F.col("period_id").isNull()
    # Hash aggregates only: per window the attended count, and per week key the
    # employee's time (so distinct weeks and months are counted on week rows).
    per_key = fanned.groupBy("empid", "period_id", F.when(overall, F.col("week")).alias("week")).agg(
        F.count(F.lit(1)).alias("attended"), F.sum("timeinoffice").alias("t")
    )
    per_employee = per_key.groupBy("empid").agg(
        F.sum(F.when(overall, F.col("t"))).alias("_total"),
        F.count(F.when(overall, F.lit(1))).alias("_weeks"),
        F.size(F.collect_set(F.when(overall, F.substring("week", 1, 8)))).alias("_months"),
        F.map_from_entries(F.collect_list(F.when(~overall, F.struct("period_id", "attended")))).alias("_attended"),
    ).select(
        "empid",
        (F.col("_total") / F.col("_weeks")).alias("averagetimeperweek"),
        (F.col("_total") / F.col("_months")).alias("averagetimepermonth"),
        "_attended",
    )
    rows = F.transform(
        table,
        lambda w: F.struct(
            w["period_id"].alias("period_id"),
            (w["weekdays"] - F.coalesce(F.element_at(F.col("_attended"), w["period_id"]), F.lit(0))).alias("empabsent"),
        ),
    )
    return per_employee.select(
        "empid", "averagetimeperweek", "averagetimepermonth", F.inline(rows)
    ).select(
        "period_id",
        "empid",
        F.col("empabsent").cast("long"),
        F.col("averagetimeperweek").cast("double"),
        F.col("averagetimepermonth").cast("double"),
    )


def _window_table(periods: DataFrame, max_periods: int) -> tuple[list, Column]:
    """The report windows, size-checked, as rows and as a literal array of structs."""
    parsed = parse_periods(periods).select(
        "period_id", "start", "end", cal.weekday_count("start", "end").cast("long").alias("weekdays")
    )
    windows = parsed.limit(max_periods + 1).collect()
    if len(windows) > max_periods:
        raise TooLargeToBroadcast(f"more than {max_periods} report windows")
    table = F.array(
        *[
            F.struct(
                F.lit(w.period_id).cast("long").alias("period_id"),
                F.lit(w.start).cast("date").alias("s"),
                F.lit(w.end).cast("date").alias("e"),
                F.lit(w.weekdays).cast("long").alias("weekdays"),
            )
            for w in windows
        ]
    )
    return windows, table


def roster_absence_by_period(
    attended_days: DataFrame, employees: DataFrame, periods: DataFrame, max_periods: int = 10_000
) -> DataFrame:
    """Absences for all windows; more than ``max_periods`` are taken in blocks."""
    return _in_blocks(periods, max_periods, lambda some: _roster_absence(attended_days, employees, some, max_periods))


def _roster_absence(attended_days: DataFrame, employees: DataFrame, periods: DataFrame, max_periods: int) -> DataFrame:
    """Absences per roster employee and window, over weekdays within employment.

    ``attended_days`` holds distinct ``(empid, day)`` local login days. Work
    days of a (period, employee) are the weekdays of the period between
    ``joined_on`` and ``left_on``; only pairs with at least one appear.

    The roster meets the attended days in one join by employee. On that partitioning, days
    within employment find their windows in the broadcast weekday calendar and are counted
    per window; the size-checked, inlined window table then adds the windows without any.
    """
    windows, table = _window_table(periods, max_periods)
    if not windows:
        return employees.sparkSession.createDataFrame(
            [], "period_id bigint, empid string, expected_days bigint, attended_days bigint, absent_days bigint, attendance_rate double"
        )
    person = ["empid", "joined_on", "left_on"]
    roster = employees.select(*person).where(F.col("empid").isNotNull())
    employed = (F.col("day") >= F.col("joined_on")) & (F.col("left_on").isNull() | (F.col("day") <= F.col("left_on")))
    days = roster.join(attended_days.where(cal.is_weekday("day")), "empid", "left").select(*person, F.when(employed, F.col("day")).alias("day"))
    day_windows = period_weekdays(periods).groupBy("day").agg(F.collect_list("period_id").alias("hits"))
    matched = days.join(broadcast_if_small(day_windows, max_periods * 400), "day", "left")
    per_window = matched.select(*person, F.explode_outer("hits").alias("period_id")).groupBy(*person, "period_id").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("period_id").isNotNull(), F.struct("period_id", "n"))
    counted = per_window.groupBy(*person).agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))
    rows = counted.select(*person, "counts", F.inline(table))
    last = F.least("e", "left_on")  # without an end of employment that of the window
    expected = cal.weekday_count(F.greatest("s", "joined_on"), last).cast("long")
    attended = F.coalesce(F.element_at("counts", F.col("period_id")), F.lit(0)).cast("long")
    out = rows.select("period_id", "empid", expected.alias("expected_days"), attended.alias("attended_days"))
    return out.where(F.col("expected_days") > 0).select(
        "*",
        (F.col("expected_days") - F.col("attended_days")).alias("absent_days"),
        (F.col("attended_days") / F.col("expected_days")).cast("double").alias("attendance_rate"),
    )


def absence_spells(sessions: DataFrame, employees: DataFrame, start: str, end: str, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Unbroken absences from ``start`` to ``end``: ``empid, first_day, last_day, days`` (missed weekdays).

    Weekdays within employment count. They are numbered without gaps, so a spell is a gap between the
    numbers of two attended days. Per employee only those numbers are kept, at most one a weekday of the period.
    """
    day = cal.local_day("loginTime", tz)
    attended = rollups.drop_incomplete_sessions(sessions).select(F.col("empId").alias("id"), day.alias("day"))
    attended = attended.where(cal.is_weekday("day") & F.col("day").between(_lit_date(start), _lit_date(end)))
    numbers = attended.select("id", cal.business_day_index("day").alias("number")).distinct().groupBy("id").agg(F.collect_list("number").alias("numbers"))
    # The first weekday of employment in the period, and the first after it.
    begins = cal.business_day_index(F.greatest(F.col("joined_on"), _lit_date(start)))
    ends = cal.business_day_index(F.date_add(F.least(F.col("left_on"), _lit_date(end)), 1))
    spans = employees.select("empid", begins.alias("begins"), ends.alias("ends")).where("begins < ends").join(numbers, F.expr("empid = id"), "left")
    inside = F.filter(F.coalesce("numbers", F.array().cast("array<bigint>")), lambda n: (n >= F.col("begins")) & (n < F.col("ends")))
    edges = F.concat(F.array(F.col("begins") - 1), F.array_sort(inside), F.array("ends"))
    pairs = spans.select("empid", edges.alias("edges")).select("empid", F.explode(F.arrays_zip("edges", F.slice("edges", 2, 1 << 30).alias("next"))).alias("gap"))
    missed = F.col("gap.next") - F.col("gap.edges") - 1
    return pairs.where(missed > 0).select(
        "empid", cal.business_day(F.col("gap.edges") + 1).alias("first_day"), cal.business_day(F.col("gap.next") - 1).alias("last_day"), missed.alias("days")
    )
