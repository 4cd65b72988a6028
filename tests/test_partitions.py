"""Tasks must not grow with the session table: its rows are dealt to partitions by their number."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from badgeflow.operators import  repair, rollups, trends
from badgeflow.operators.sizing import partitions_for, shuffled_to
from badgeflow.schemas import SUMMARY_COLUMNS, SUMMARY_KEY

ROWS = 3_000_001  # for seven partitions


@pytest.fixture(scope="module")
def sessions(spark):
    login = (F.col("id") * 7 + 1477938600).alias("loginTime")
    return spark.range(ROWS).select((F.col("id") % 50).cast("string").alias("empId"), login, (login + 60).alias("logoutTime"))


def exchanges(df):
    return re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", [
    rollups.time_in_office_summary,
    lambda s: rollups.time_in_office_summary(s, compat=True),
    lambda s: rollups.period_rollup(rollups.day_rollup(s)),
    lambda s: rollups.weekly_time(rollups.day_rollup(s)),
    lambda s: rollups.weekly_time(rollups.day_rollup(s), compat=True),
    lambda s: trends.weekly_change(rollups.day_rollup(s)),
])
def test_day_rows_are_dealt_by_the_number_of_sessions(sessions, job):
    found = exchanges(job(sessions))
    assert len(found) == 2 and {n for _, n in found} == {"7"}


@pytest.fixture(scope="module")
def summaries(spark):
    row = [F.col("id").cast("string").alias(c) if c in SUMMARY_KEY else F.col("id").alias(c) for c in SUMMARY_COLUMNS]
    return spark.range(ROWS).select(*row), spark.range(5).select(*row)


def test_summaries_are_compared_in_partitions_by_their_rows(summaries):
    assert [n for _, n in exchanges(repair.reconciled_summary(*summaries, partitions_for(*summaries)))] == ["7"]


def test_aggregates_can_be_shuffled_to_more_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    total = lambda: spark.range(9).groupBy(F.col("id") % 3).count()
    with shuffled_to(spark, int(before) + 3):
        assert exchanges(total())[0][1] == str(int(before) + 3)
    with shuffled_to(spark, 1), pytest.raises(ValueError):
        assert exchanges(total())[0][1] == before
        raise ValueError
    assert spark.conf.get(name) == before
