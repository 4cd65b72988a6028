"""Row-level session transforms: completeness, durations, calendar tags, checks.

A *session* is one badge login/logout pair: ``empId string, loginTime long,
logoutTime long`` with epoch seconds. Nothing here shuffles except the checks
that compare a row with other rows (duplicates, roster lookups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.functions import calendar as cal
from badgeflow.operators.sizing import broadcast_if_small
from badgeflow.schemas import SESSION_COLUMNS


def drop_incomplete_sessions(sessions: DataFrame) -> DataFrame:
    """Keep rows whose ``empId``, ``loginTime`` and ``logoutTime`` are all present.

    Nothing else is validated: repeats, negative, zero and very long sessions
    stay, as the legacy loader kept every record it could fill.
    """
    return sessions.where(
        F.col("empId").isNotNull() & F.col("loginTime").isNotNull() & F.col("logoutTime").isNotNull()
    ).select(*SESSION_COLUMNS)


def session_durations(sessions: DataFrame) -> DataFrame:
    """Every row with ``duration = logoutTime - loginTime`` (null if a time is null)."""
    return sessions.select(*SESSION_COLUMNS, (F.col("logoutTime") - F.col("loginTime")).alias("duration"))


def with_login_calendar(sessions: DataFrame, tz: str = cal.DEFAULT_TZ, compat: bool = False) -> DataFrame:
    """Add the login's local ``day`` (date), ``week_key``, ``month_key`` and ``second_of_day``."""
    tagged = sessions.withColumn("day", cal.local_day("loginTime", tz))
    return tagged.select(
        *sessions.columns,
        "day",
        cal.week_key("day", compat).alias("week_key"),
        cal.month_key("day", compat).alias("month_key"),
        cal.local_second_of_day("loginTime", tz).cast("int").alias("second_of_day"),
    )


def session_calendar_keys(sessions: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Rows with a login instant, tagged with local day, week key, month key and second of day."""
    return with_login_calendar(sessions.where(F.col("loginTime").isNotNull()), tz).select(
        *SESSION_COLUMNS, "day", "week_key", "month_key", "second_of_day"
    )


def session_calendar_keys_compat(sessions: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Rows with a login instant, tagged with the legacy week-based week and month keys."""
    return with_login_calendar(sessions.where(F.col("loginTime").isNotNull()), tz, compat=True).select(
        "empId", "loginTime", "day", "week_key", "month_key"
    )


def login_text(sessions: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """Each row with a login instant as ``empId`` and its local ``yyyy-MM-dd HH:mm:ss`` text."""
    return sessions.where(F.col("loginTime").isNotNull()).select(
        "empId", F.date_format(cal.local_time("loginTime", tz), "yyyy-MM-dd HH:mm:ss").alias("text")
    )


def arrival_second_from_text(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` texts into ``second_of_day``; other shapes give null."""
    return texts.withColumn("second_of_day", cal.second_of_day_from_text(text_col))


# Rosters up to this many rows are broadcast to per-session lookups, so a
# shared account with very many sessions never concentrates in one shuffle
# partition; larger rosters are shuffle-joined and left to adaptive skew-join
# splitting.
ROSTER_BROADCAST_ROWS = 2_000_000


def _roster_ids(employees: DataFrame) -> DataFrame:
    ids = employees.select(F.col("empid").alias("_roster_id")).where(F.col("_roster_id").isNotNull()).distinct()
    return broadcast_if_small(ids, ROSTER_BROADCAST_ROWS)


def validate_sessions(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Every session row with ``reason``: the first failed check, or null for a clean row.

    Checks in order: ``missing_field``, ``negative_duration``, ``unknown_employee``.
    The roster lookup is a left join on the id, broadcast after a row count
    when the roster is within bound.
    """
    joined = sessions.join(_roster_ids(employees), F.col("empId") == F.col("_roster_id"), "left")
    reason = (
        F.when(
            F.col("empId").isNull() | F.col("loginTime").isNull() | F.col("logoutTime").isNull(),
            F.lit("missing_field"),
        )
        .when(F.col("logoutTime") < F.col("loginTime"), F.lit("negative_duration"))
        .when(F.col("_roster_id").isNull(), F.lit("unknown_employee"))
    )
    return joined.select(*SESSION_COLUMNS, reason.alias("reason"))


QUALITY_CHECKS = [
    "null_field",
    "negative",
    "zero_length",
    "over_24h",
    "overnight",
    "weekend",
    "unknown_employee",
    "repeat",
]


def session_quality_report(sessions: DataFrame, employees: DataFrame, tz: str = cal.DEFAULT_TZ) -> DataFrame:
    """One row per check with the number of rows it flags; all checks appear.

    Repeats are counted by grouping identical complete rows (copies beyond the
    first); every other check is a conditional count in the same pass.
    """
    flagged = sessions.join(_roster_ids(employees), F.col("empId") == F.col("_roster_id"), "left")
    # Identical rows collapse to one group with a copy count (grouping treats
    # nulls as equal), so every check is a copy-weighted conditional sum in a
    # single aggregate and repeats are the copies beyond the first.
    grouped = flagged.groupBy("empId", "loginTime", "logoutTime", "_roster_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    complete = (
        F.col("empId").isNotNull() & F.col("loginTime").isNotNull() & F.col("logoutTime").isNotNull()
    )
    length = F.col("logoutTime") - F.col("loginTime")
    login_day = cal.local_day("loginTime", tz)
    logout_day = cal.local_day("logoutTime", tz)

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("copies")).otherwise(0)), F.lit(0)).cast("long")

    wide = grouped.agg(
        weighted(~complete).alias("null_field"),
        weighted(complete & (length < 0)).alias("negative"),
        weighted(complete & (length == 0)).alias("zero_length"),
        weighted(complete & (length > 86400)).alias("over_24h"),
        weighted(complete & (length > 0) & (logout_day > login_day)).alias("overnight"),
        weighted(complete & (F.weekday(login_day) >= 5)).alias("weekend"),
        weighted(complete & F.col("_roster_id").isNull()).alias("unknown_employee"),
        F.coalesce(F.sum(F.when(complete, F.col("copies") - 1).otherwise(0)), F.lit(0)).cast("long").alias("repeat"),
    )
    stacked = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) as (check, rows)")


def duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Distinct rows delivered at least twice, with their number of copies (nulls match nulls)."""
    return (
        sessions.groupBy(*SESSION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def sessions_outside_employment(
    sessions: DataFrame, employees: DataFrame, tz: str = cal.DEFAULT_TZ
) -> DataFrame:
    """Sessions of roster employees whose local login day is before joining or after leaving."""
    roster = broadcast_if_small(
        employees.select(F.col("empid").alias("_rid"), "joined_on", "left_on").where(F.col("_rid").isNotNull()),
        ROSTER_BROADCAST_ROWS,
    )
    tagged = sessions.where(F.col("empId").isNotNull() & F.col("loginTime").isNotNull()).withColumn(
        "login_day", cal.local_day("loginTime", tz)
    )
    joined = tagged.join(roster, F.col("empId") == F.col("_rid"), "inner")
    outside = (F.col("login_day") < F.col("joined_on")) | (
        F.col("left_on").isNotNull() & (F.col("login_day") > F.col("left_on"))
    )
    return joined.where(outside).select(*SESSION_COLUMNS, "login_day", "joined_on", "left_on")
