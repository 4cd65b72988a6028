"""Jobs that treat sessions as time intervals ``[loginTime, logoutTime)``.

Only complete sessions with ``logoutTime > loginTime`` are intervals; repeats
count. Local days and hours are in the offices' zone, Asia/Kolkata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.sources.tables import read_table


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "office_sessions")
