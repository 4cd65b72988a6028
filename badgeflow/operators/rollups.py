"""Time in office by day, week and month, first logins and typical arrival.

Scale design
------------
Raw sessions are shuffled by ``(empid, local day)``, so a hot account (one id holding a
large share of all rows) is spread over many tasks, and reduced there to one row per employee
and day. Only these rows are shuffled by employee. Everything keyed by employee then runs on
that partitioning with no further shuffle: week and month totals, windows and the median
arrival. The number of partitions follows the number of sessions, so a task holds about as much
whatever the length of the history.

Jobs that need several things from the day rows (the summary, the period
rollup) do not branch and re-join: each branch of a plan would be pruned to
different columns and scan the sessions again. Instead window functions plus a generator
produce every output row in one pipeline: one scan, two shuffles, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators.sessions import drop_incomplete_sessions
from badgeflow.operators.sizing import partitions_for


def day_rollup(sessions: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Per ``(empid, day)``: summed duration and least login second of the local day.

    Incomplete rows are dropped; repeats, overlaps and negative durations count
    as they are. A session belongs wholly to its login's local day.
    Columns: ``empid, day (date), timeinoffice, firstlogintime``; the rows are partitioned by employee.
    """
    partitions = partitions_for(sessions)
    rows = drop_incomplete_sessions(sessions).select(
        F.col("empId").alias("empid"),
        cal.local_day("loginTime", tz).alias("day"),
        (F.col("logoutTime") - F.col("loginTime")).alias("duration"),
        cal.local_second_of_day("loginTime", tz).alias("arrival"),
    )
    days = rows.repartition(partitions, "empid", "day").groupBy("empid", "day").agg(
        F.sum("duration").cast("long").alias("timeinoffice"), F.min("arrival").alias("firstlogintime")
    )
    return days.repartition(partitions, "empid")


def daily_time(days: DataFrame) -> DataFrame:
    """``empid, date ('yyyy-MM-dd'), timeinoffice`` from a day rollup."""
    return days.select("empid", cal.day_key("day").alias("date"), "timeinoffice")


def first_login(days: DataFrame) -> DataFrame:
    """``empid, date, firstlogintime`` (second of local day) from a day rollup."""
    return days.select("empid", cal.day_key("day").alias("date"), "firstlogintime")


def _period_totals(days: DataFrame, key) -> DataFrame:
    return days.groupBy("empid", key.alias("date")).agg(F.sum("timeinoffice").cast("long").alias("timeinoffice"))


def weekly_time(days: DataFrame, compat: bool = False) -> DataFrame:
    """Totals per employee and month-split week key (``compat``: week-based year)."""
    return _period_totals(days, cal.week_key("day", compat))


def monthly_time(days: DataFrame, compat: bool = False) -> DataFrame:
    """Totals per employee and month key (``compat``: week-based year)."""
    return _period_totals(days, cal.month_key("day", compat))


def with_expected_arrival(days: DataFrame) -> DataFrame:
    """Add ``expectedtimeinoffice`` to every day row with window functions.

    The distinct non-zero first logins are dense-ranked within the employee;
    the median is read off the ranks, so no per-row arrays are built.
    """
    nz = F.when(F.col("firstlogintime") != 0, F.col("firstlogintime"))
    ranked = days.withColumn("_nz", nz).withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy("empid").orderBy(F.col("_nz").asc_nulls_last()))
    )
    whole = Window.partitionBy("empid")
    counted = ranked.withColumn("_n", F.max(F.when(F.col("_nz").isNotNull(), F.col("_rank"))).over(whole))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    lo = F.max(F.when(F.col("_nz").isNotNull() & (F.col("_rank") == lo_rank), F.col("_nz"))).over(whole)
    hi = F.max(F.when(F.col("_nz").isNotNull() & (F.col("_rank") == hi_rank), F.col("_nz"))).over(whole)
    return counted.withColumn("expectedtimeinoffice", F.floor((lo + hi) / 2).cast("long")).drop("_nz", "_rank", "_n")


def _period_entries(compat: bool):
    """For a day row: its day entry and its contributions to its week and month."""
    zero = F.lit(0).cast("long")

    def entry(key, first):
        return F.struct(key.alias("date"), F.col("timeinoffice").alias("_t"), first.alias("_f"))

    return F.array(
        entry(cal.day_key("day"), F.col("firstlogintime")),
        entry(cal.week_key("day", compat), zero),
        entry(cal.month_key("day", compat), zero),
    )


def _fold_periods(rows: DataFrame, compat: bool, extra: list[str]) -> DataFrame:
    """Fan each day row out to its day, week and month keys and sum per key.

    Day keys are unique per employee, so a day entry keeps its own values;
    week and month entries add up their days with a first login of 0.
    """
    fanned = rows.select("empid", *extra, F.inline(_period_entries(compat)))
    return fanned.groupBy("empid", "date").agg(
        F.sum("_t").cast("long").alias("timeinoffice"),
        F.min("_f").alias("firstlogintime"),
        *[F.max(c).alias(c) for c in extra],
    )


def period_rollup(days: DataFrame, compat: bool = False) -> DataFrame:
    """Day, week and month rows in one table: ``empid, date, timeinoffice, firstlogintime``.

    ``firstlogintime`` is the day's first login second on day rows and 0 on
    week and month rows. Each day row is fanned out to its three keys and one
    aggregate sums them (combined map-side), so the table comes from a single
    pass over the day rollup.
    """
    return _fold_periods(days, compat, [])


def distinct_median(values_sorted) -> F.Column:
    """Median of a sorted array of distinct values: the middle value, or the two
    middle values' sum div 2 for an even count; null for an empty array."""
    n = F.size(values_sorted)
    lo = F.get(values_sorted, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(values_sorted, F.floor(n / 2).cast("int"))
    return F.when(n > 0, F.floor((lo + hi) / 2).cast("long"))


def expected_arrival(days: DataFrame) -> DataFrame:
    """Typical arrival per employee: median of the distinct non-zero daily first logins.

    One row per employee with a day row; null when every first login is at
    midnight. The distinct set per employee is bounded by 86,400 values and is
    merged map-side (``collect_set`` is a partial aggregate).
    """
    arrivals = F.array_sort(
        F.collect_set(F.when(F.col("firstlogintime") != 0, F.col("firstlogintime")))
    )
    return days.groupBy("empid").agg(distinct_median(arrivals).alias("expectedtimeinoffice"))


def sorted_arrivals(days: DataFrame) -> DataFrame:
    """Each employee's arrival list exploded: ``empid, pos, arrival``.

    The list is 0 followed by the distinct non-zero daily first logins,
    ascending, as the legacy job saw it after mixing in week and month rows.
    """
    arrivals = F.array_sort(F.collect_set(F.when(F.col("firstlogintime") != 0, F.col("firstlogintime"))))
    lists = days.groupBy("empid").agg(F.concat(F.array(F.lit(0).cast("long")), arrivals).alias("arrivals"))
    return lists.select("empid", F.posexplode("arrivals").alias("pos", "arrival"))


def attach_expected_arrival(rollup: DataFrame, expected: DataFrame) -> DataFrame:
    """Copy each employee's typical arrival onto all of their rollup rows.

    A left join keeps every rollup row; the expected side is one row per
    employee, so adaptive execution broadcasts it only when its measured size
    is under the broadcast threshold and shuffles both sides otherwise.
    """
    return rollup.join(expected, "empid", "left").select(
        "empid", "date", "timeinoffice", "firstlogintime", "expectedtimeinoffice"
    )


def summary_layout(summary: DataFrame, compat: bool = False) -> DataFrame:
    """Five summary columns; ``compat`` exchanges ``timeinoffice`` and ``firstlogintime``.

    The exchange is its own inverse, so the same call also repairs data stored
    in the legacy layout.
    """
    if not compat:
        return summary.select("empid", "date", "timeinoffice", "firstlogintime", "expectedtimeinoffice")
    return summary.select(
        "empid",
        "date",
        F.col("firstlogintime").alias("timeinoffice"),
        F.col("timeinoffice").alias("firstlogintime"),
        "expectedtimeinoffice",
    )


def summary_from_days(days: DataFrame, compat: bool = False) -> DataFrame:
    """The summary from a day rollup, in one pipeline: a window gives every row the
    employee's typical arrival, and the day, week and month rows are folded from the day
    rows by an aggregate that needs no further shuffle (the rows are already partitioned
    by employee)."""
    return summary_from_typical_days(with_expected_arrival(days), compat)


def summary_from_typical_days(days: DataFrame, compat: bool = False) -> DataFrame:
    """The summary from day rows that have the employee's ``expectedtimeinoffice`` already."""
    return summary_layout(_fold_periods(days, compat, ["expectedtimeinoffice"]), compat)


def time_in_office_summary(sessions: DataFrame, tz: str = cal.DEFAULT_TZ, compat: bool = False) -> DataFrame:
    """The summary: day, week and month rows with the employee's typical arrival on each.

    ``compat`` reproduces the legacy output: week-based years in week and month
    keys and the duration / first-login columns exchanged. The session table
    is read once; one row per employee and day goes on to the second shuffle.
    """
    return summary_from_days(day_rollup(sessions, tz), compat)


def stack_periods(sessions: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Three rows per complete session: its day, week and month key with duration and arrival.

    ``arrival`` is the login second of day on day rows and 0 on the others.
    Built as one projection plus ``inline`` so the scan is shared by all three.
    """
    base = drop_incomplete_sessions(sessions).select(
        F.col("empId").alias("empid"),
        cal.local_day("loginTime", tz).alias("day"),
        (F.col("logoutTime") - F.col("loginTime")).alias("duration"),
        cal.local_second_of_day("loginTime", tz).alias("sec"),
    )
    zero = F.lit(0).cast("long")

    def row(key, grain, arrival):
        return F.struct(key.alias("date"), F.lit(grain).alias("grain"), arrival.alias("arrival"))

    fanned = base.select(
        "empid",
        "duration",
        F.inline(
            F.array(
                row(cal.day_key("day"), "day", F.col("sec")),
                row(cal.week_key("day"), "week", zero),
                row(cal.month_key("day"), "month", zero),
            )
        ),
    )
    return fanned.select("empid", "date", "grain", "duration", "arrival")
