"""Interval jobs against brute-force computations on small, deliberately awkward inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from badgeflow.operators import scans

TZ = "Asia/Kolkata"
OFFSET = 19800
SCHEMA = "empId string, loginTime long, logoutTime long"
BASE = 1477938600  # 2016-11-01 00:00 local


def sample_rows():
    """Repeats, nesting, touching ends, zero and negative lengths, a multi-day session, nulls."""
    rows = [
        ("a", BASE + 100, BASE + 500), ("a", BASE + 100, BASE + 500), ("a", BASE + 200, BASE + 300),
        ("a", BASE + 500, BASE + 900), ("a", BASE + 2000, BASE + 2000), ("a", BASE + 3000, BASE + 2500),
        ("b", BASE + 86000, BASE + 86400 * 3 + 50), ("b", BASE + 86400 * 2, BASE + 86400 * 2 + 10),
        ("c", BASE + 900, BASE + 1000), ("c", BASE - 50, BASE + 50), ("d", None, BASE), (None, BASE, BASE + 10),
    ]
    rnd = random.Random(5)
    for i in range(120):
        s = BASE + rnd.randrange(0, 5 * 86400)
        rows.append((rnd.choice("abcdef"), s, s + rnd.randrange(-600, 40000)))
    return rows


def intervals_of(rows):
    return [(e, s, t) for e, s, t in rows if e is not None and s is not None and t is not None and t > s]


def local_day(t):
    return dt.date(1970, 1, 1) + dt.timedelta(days=(t + OFFSET) // 86400)


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA)


def merged_blocks(ivs):
    out = []
    for e in sorted({x[0] for x in ivs}):
        cur = None
        for _, s, t in sorted(x for x in ivs if x[0] == e):
            if cur and s <= cur[1]:
                cur[1] = max(cur[1], t)
            else:
                if cur:
                    out.append((e, *cur))
                cur = [s, t]
        out.append((e, *cur))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=25))
def test_count_below_across_small_buckets(spark, pts):
    values = spark.createDataFrame([(k, v) for k, v, _ in pts], "k string, pos long")
    queries = spark.createDataFrame([(k, q) for k, _, q in pts], "k string, pos long")
    for strict in (True, False):
        got = {(r.k, r.pos): r.below for r in scans.count_below(values, queries, ["k"], strict=strict, width=7).collect()}
        for k, _, q in pts:
            n = sum(1 for k2, v, _ in pts if k2 == k and (v < q if strict else v <= q))
            assert got[(k, q)] == n


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 80), st.integers(1, 15)), min_size=1, max_size=25))
def test_merge_blocks_across_small_buckets(spark, pts):
    rows = [("k", s, s + n) for s, n in pts]
    df = spark.createDataFrame(rows, "empid string, start long, end long")
    labels = {r.start: r.block for r in scans.merge_blocks(df, ["empid"], width=9).collect()}
    blocks = merged_blocks(rows)
    for _, s, _ in rows:
        expected = next(i for i, (_, bs, be) in enumerate(blocks, 1) if bs <= s < be or bs == s)
        assert labels[s] == expected
