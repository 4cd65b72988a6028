"""Record layouts shared by every job.

Sessions spell the id ``empId``; summaries and reports spell it ``empid``.
Both are kept because stored files and gate feeds use these names.
"""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

SESSIONS = StructType(
    [
        StructField("empId", StringType()),
        StructField("loginTime", LongType()),
        StructField("logoutTime", LongType()),
    ]
)

ROLLUP = StructType(
    [
        StructField("empid", StringType()),
        StructField("date", StringType()),
        StructField("timeinoffice", LongType()),
        StructField("firstlogintime", LongType()),
    ]
)

SUMMARY = StructType(ROLLUP.fields + [StructField("expectedtimeinoffice", LongType())])

REPORT = StructType(
    [
        StructField("empid", StringType()),
        StructField("empabsent", LongType()),
        StructField("averagetimeperweek", DoubleType()),
        StructField("averagetimepermonth", DoubleType()),
    ]
)

SUMMARY_KEY = ["empid", "date"]
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]
