"""Table maintenance jobs: the nightly run, summary upserts, merges and repairs, retention,
resumable ingest, exports and synthetic data.

Jobs that change stored tables do so in a store of their own, which begins with the tables of
``root``, and return what it holds afterwards. The files in ``root`` stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeflow.functions.calendar import DEFAULT_TZ
from badgeflow.operators import repair, report, rollups
from badgeflow.runtime import scratch_path
from badgeflow.schemas import SESSION_COLUMNS, SUMMARY, SUMMARY_COLUMNS
from badgeflow.sources import session_store
from badgeflow.sources.tables import export_json_lines, read_table, table_path


# --- registered jobs -------------------------------------------------------------


#: What the attendance report asks of the summary view: days attended and average times.
REPORT_STATEMENTS = {
    "absent": "select empid, count(*) from time_in_office where date like '%-%-%' group by empid",
    "averagetimepermonth": "select empid, avg(timeinoffice) from time_in_office where date like '____-__m' group by empid",
    "averagetimeperweek": "select empid, avg(timeinoffice) from time_in_office where date like '%-% %w' group by empid",
}
