"""Writers of checked session tables and timesheets, and the deletion of former employees' rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.operators import cleaning
from badgeflow.operators.sizing import broadcast_if_small
from badgeflow.runtime import checkpoint_root
from badgeflow.sources.store import TableStore
from badgeflow.sources.summary_store import SESSIONS, SUMMARY, summary_month

CHECKED, CLEAN, SET_ASIDE, TIMESHEETS = "checked_sessions", "clean_sessions", "sessions_set_aside", "timesheets"


def store_checked_sessions(store: TableStore, checked: DataFrame) -> DataFrame:
    """Write session rows with their ``reason`` once, split into the parts ``clean`` and ``quarantine``."""
    change = store.begin()
    change.replace(CHECKED, checked, F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    change.publish()
    return store.read(CHECKED)


def store_clean_sessions(store: TableStore, sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Write the clean sessions, and the rows set aside as they were stored, with the reason."""
    judged = cleaning.judge_sessions(sessions, employees)
    change = store.begin()
    change.replace(CLEAN, cleaning.clean_sessions(judged))
    change.replace(SET_ASIDE, judged.where("reason is not null").drop("roster_id"))
    change.publish()
    return store.read(CLEAN)


def store_timesheets(store: TableStore, sessions: DataFrame, employees: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write the monthly timesheets, and for correction every session row that they leave out as wrong.

    Rows longer than a day have the reason ``no_logout``. Empty sessions add no time, but aren't wrong.
    """
    judged = cleaning.judge_sessions(sessions, employees)
    reason = F.coalesce("reason", F.when(cleaning.without_logout(), "no_logout"))
    change = store.begin()
    change.replace(TIMESHEETS, cleaning.monthly_timesheet(cleaning.clean_sessions(judged), tz))
    change.replace(SET_ASIDE, judged.withColumn("reason", reason).where("reason is not null").drop("roster_id"))
    change.publish()
    return store.read(TIMESHEETS)


def purge_former_employees(store: TableStore, employees: DataFrame, cutoff: str) -> DataFrame:
    """Delete the rows of employees who left before ``cutoff`` from the stored sessions and summary, in one change.

    Mistyped ids belong to the employee that cleaning matches them to. Rows without an id or an owner stay.
    Returns the number of rows deleted per table and employee; a second run deletes nothing.
    """
    checkpoint_root(store.spark)
    due = employees.where(F.col("left_on") < F.lit(cutoff).cast("date")).select(F.col("empid").alias("roster_id")).distinct()
    change, counts = store.begin(), []
    for table, column, part in ((SESSIONS, "empId", None), (SUMMARY, "empid", summary_month())):
        rows = change.read(table)
        sizes = rows.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
        owned = cleaning.roster_matches(sizes, employees).join(due, "roster_id", "left_semi")
        gone = sizes.join(owned, "id").select("id", F.col("roster_id").alias("empid"), "n").checkpoint()
        counts.append(gone.groupBy("empid").agg(F.sum("n").alias("deleted")).select(F.lit(table).alias("table_name"), "empid", "deleted"))
        if not gone.isEmpty():
            ids = broadcast_if_small(gone.select(F.col("id").alias("gone_id")), cleaning.BROADCAST_IDS)
            change.replace(table, rows.join(ids, F.col(column) == F.col("gone_id"), "left_anti"), part)
    change.publish()
    return counts[0].unionByName(counts[1])
