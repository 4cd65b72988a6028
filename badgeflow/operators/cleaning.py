"""Sessions that totals can rest on: ids matched to the roster, repeats counted once, and hours without overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators.intervals import local_midnight_epoch
from badgeflow.operators.sizing import broadcast_if_small
from badgeflow.schemas import SESSION_COLUMNS

#: Longest session, in seconds, that has a real logout.
LONGEST_SESSION = 86_400
#: Tables of ids up to this many rows are broadcast to the sessions, so that a busy account stays spread out.
BROADCAST_IDS = 2_000_000


def _reduced(id_text: Column) -> Column:
    """An id as it is compared when it was mistyped: without spaces around it, then without leading zeros."""
    return F.regexp_replace(F.trim(id_text), "^0+", "")


def roster_matches(ids: DataFrame, employees: DataFrame) -> DataFrame:
    """``id`` and the ``roster_id`` that it stands for, for those of the ids that have one.

    An id on the roster stands for itself. Any other stands for the one roster id that reads the same without
    spaces around it and leading zeros; where several do, or nothing is left of it, for none.
    """
    roster = employees.select("empid").where("empid is not null").distinct()
    alike = roster.groupBy(_reduced(F.col("empid")).alias("text")).agg(F.min("empid").alias("one"), F.count("*").alias("n"))
    alike = alike.where("n = 1 and text <> ''").select("text", "one")
    written = ids.select("id").where("id is not null").distinct()
    exact = written.join(roster, F.col("id") == F.col("empid"), "left")
    found = exact.join(alike, F.expr("empid is null") & (_reduced(F.col("id")) == F.col("text")), "left")
    return found.select("id", F.coalesce("empid", "one").alias("roster_id")).where("roster_id is not null")


def judge_sessions(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Every session row as stored, with the roster's id in ``roster_id`` and the first ``reason`` against it, or null.

    Reasons in order: ``missing_field``, ``negative_duration``, ``unknown_employee``.
    """
    matches = roster_matches(sessions.select(F.col("empId").alias("id")), employees)
    joined = sessions.join(broadcast_if_small(matches, BROADCAST_IDS), F.col("empId") == F.col("id"), "left")
    reason = (
        F.when(F.col("empId").isNull() | F.col("loginTime").isNull() | F.col("logoutTime").isNull(), "missing_field")
        .when(F.col("logoutTime") < F.col("loginTime"), "negative_duration")
        .when(F.col("id").isNull(), "unknown_employee")
    )
    return joined.select(*SESSION_COLUMNS, "roster_id", reason.alias("reason"))


def clean_sessions(judged: DataFrame) -> DataFrame:
    """One row per distinct good session under the roster's id, with the number of ``copies`` it stands for."""
    good = judged.where("reason is null").select(F.col("roster_id").alias("empId"), "loginTime", "logoutTime")
    return good.groupBy(*SESSION_COLUMNS).agg(F.count("*").alias("copies"))


def without_logout() -> Column:
    """Whether a session is too long to have a real logout."""
    return F.col("logoutTime") - F.col("loginTime") > LONGEST_SESSION


def monthly_timesheet(clean: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Per employee and month: days with a login, seconds present and those of them on weekends.

    ``clean`` holds sessions, of which empty ones and those without a real logout don't count. They are cut at
    local midnight, and within a day a second counts once, however many sessions cover it. The pieces are shuffled
    once, by employee and day, so a busy account is spread over its days.
    """
    counted = clean.where(F.col("logoutTime") > F.col("loginTime")).where(~without_logout())
    first, last = cal.local_day("loginTime", tz), cal.local_day(F.col("logoutTime") - 1, tz)
    pieces = counted.select(F.col("empId").alias("empid"), "loginTime", "logoutTime", first.alias("login_day"), F.explode(F.sequence(first, last)).alias("day"))
    pieces = pieces.select(
        "empid", "day", (F.col("day") == F.col("login_day")).alias("login"),
        F.greatest("loginTime", local_midnight_epoch(F.col("day"), tz)).alias("start"),
        F.least("logoutTime", local_midnight_epoch(F.date_add("day", 1), tz)).alias("end"),
    ).repartition("empid", "day")
    earlier = Window.partitionBy("empid", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start")))
    seconds = pieces.withColumn("seconds", F.greatest(F.col("end") - covered, F.lit(0)))
    days = seconds.groupBy("empid", "day").agg(F.sum("seconds").alias("seconds"), F.max("login").cast("long").alias("login"))
    return days.groupBy("empid", cal.month_key("day").alias("month")).agg(
        F.sum("login").alias("days"),
        F.sum("seconds").cast("long").alias("timeinoffice"),
        F.sum(F.when(cal.is_weekday("day"), 0).otherwise(F.col("seconds"))).cast("long").alias("weekendtime"),
    )
