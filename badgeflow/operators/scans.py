"""Ordered scans (running counts and running maxima) that stay bounded per task.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one
task; when one employee (or, for whole-office questions, the whole timeline)
holds a large share of the rows, that task is the job. The scans here split the
ordered axis into fixed-width buckets and combine two small pieces:

* a *carry* per ``(key, bucket)``: the aggregate over all earlier buckets,
  computed on a table with one row per occupied bucket;
* a window inside ``(key, bucket)`` over *distinct* positions, so a bucket of
  width ``W`` seconds never holds more than ``W`` (or ``2W``) rows whatever the
  data volume.

Results are returned per distinct position and joined back to the rows by the
caller, which shuffles on ``(key, position)`` and so spreads a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
HOUR = 3_600


def _bucket(pos: str, width: int):
    return F.floor(F.col(pos) / F.lit(width)).cast("long")


def _prefix_window(keys: list[str], order: str, exclusive: bool):
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    return w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)


def count_below(
    values: DataFrame,
    queries: DataFrame,
    keys: list[str],
    pos: str = "pos",
    weight: str | None = None,
    strict: bool = True,
    width: int = DAY,
) -> DataFrame:
    """For each distinct query ``(keys, pos)``, the number (or summed ``weight``) of
    value rows of the same keys whose position is ``< pos`` (``strict``) or ``<= pos``.

    Returns ``keys + [pos, "below"]`` with one row per distinct query position.
    """
    w = F.col(weight) if weight else F.lit(1)
    vals = values.groupBy(*keys, pos).agg(F.sum(w).cast("long").alias("_n"))
    qs = queries.select(*keys, pos).distinct()
    vals_b = vals.withColumn("_b", _bucket(pos, width))
    qs_b = qs.withColumn("_b", _bucket(pos, width))

    buckets = (
        vals_b.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
        .unionByName(qs_b.select(*keys, "_b", F.lit(0).cast("long").alias("_bn")))
        .groupBy(*keys, "_b").agg(F.sum("_bn").alias("_bn"))
    )
    carry = buckets.select(
        *keys, "_b", F.coalesce(F.sum("_bn").over(_prefix_window(keys, "_b", True)), F.lit(0)).alias("_carry")
    )

    # Inside a bucket: value rows and query rows at distinct positions. At equal
    # positions values sort after queries for a strict count and before them
    # otherwise, so a running sum at a query row counts exactly the right values.
    tie_value = 1 if strict else 0
    tie_query = 0 if strict else 1
    events = vals_b.select(*keys, "_b", pos, "_n", F.lit(tie_value).alias("_tie")).unionByName(
        qs_b.select(*keys, "_b", pos, F.lit(0).cast("long").alias("_n"), F.lit(tie_query).alias("_tie"))
    )
    inner = Window.partitionBy(*keys, "_b").orderBy(pos, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("_run", F.sum("_n").over(inner)).where(F.col("_tie") == tie_query)
    return running.join(carry, [*keys, "_b"], "inner").select(
        *keys, pos, (F.col("_carry") + F.col("_run")).cast("long").alias("below")
    )


def merge_blocks(
    intervals: DataFrame,
    keys: list[str],
    start: str = "start",
    end: str = "end",
    merge_touching: bool = True,
    width: int = DAY,
) -> DataFrame:
    """Label each distinct interval start with the block it belongs to.

    Intervals of the same keys are merged into blocks when they overlap (and,
    with ``merge_touching``, when one ends exactly where the next starts).
    Returns ``keys + [start, "block", "reach"]`` with one row per distinct
    start; ``block`` is a 1-based block number within the keys, increasing with
    time, and ``reach`` the furthest end of the intervals with that start.
    """
    starts = intervals.groupBy(*keys, start).agg(F.max(end).alias("_end")).withColumn("_b", _bucket(start, width))

    bucket_max = starts.groupBy(*keys, "_b").agg(F.max("_end").alias("_bmax"))
    carry_max = bucket_max.select(*keys, "_b", F.max("_bmax").over(_prefix_window(keys, "_b", True)).alias("_cmax"))

    inner_prev = Window.partitionBy(*keys, "_b").orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        starts.join(carry_max, [*keys, "_b"], "inner")
        .withColumn("_prev", F.greatest(F.max("_end").over(inner_prev), F.col("_cmax")))
        .withColumn(
            "_new",
            F.when(
                F.col("_prev").isNull()
                | ((F.col(start) > F.col("_prev")) if merge_touching else (F.col(start) >= F.col("_prev"))),
                F.lit(1),
            ).otherwise(F.lit(0)),
        )
    )

    bucket_new = flagged.groupBy(*keys, "_b").agg(F.sum("_new").alias("_bnew"))
    carry_new = bucket_new.select(
        *keys, "_b", F.coalesce(F.sum("_bnew").over(_prefix_window(keys, "_b", True)), F.lit(0)).alias("_cnew")
    )
    inner_run = Window.partitionBy(*keys, "_b").orderBy(start).rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.withColumn("_run", F.sum("_new").over(inner_run))
        .join(carry_new, [*keys, "_b"], "inner")
        .select(*keys, start, (F.col("_cnew") + F.col("_run")).cast("long").alias("block"), F.col("_end").alias("reach"))
    )


def nearest_following(
    df: DataFrame,
    keys: list[str],
    pos: str,
    marker: str,
    out: str,
    width: int = 1024,
) -> DataFrame:
    """Add ``out``: the least ``pos`` strictly after each row's among rows of the
    same keys where boolean column ``marker`` is true (null if none).

    Positions must be unique within the keys (e.g. line numbers of a file). The
    search is a suffix minimum over fixed-width buckets plus a window inside
    the row's own bucket, so a very long file is still split across tasks.
    """
    b = _bucket(pos, width)
    tagged = df.withColumn("_b", b).withColumn("_m", F.when(F.col(marker), F.col(pos)))
    per_bucket = tagged.groupBy(*keys, "_b").agg(F.min("_m").alias("_bmin"))
    later = (
        Window.partitionBy(*keys).orderBy(F.col("_b").desc()) if keys else Window.orderBy(F.col("_b").desc())
    ).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.min("_bmin").over(later).alias("_after_bucket"))
    inside = Window.partitionBy(*keys, "_b").orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_in_bucket", F.min("_m").over(inside))
        .join(carry, [*keys, "_b"], "inner")
        .withColumn(out, F.coalesce(F.col("_in_bucket"), F.col("_after_bucket")))
        .drop("_b", "_m", "_in_bucket", "_after_bucket")
    )


def interval_ranks(intervals: DataFrame, keys: list[str], start: str = "start", end: str = "end", width: int = DAY) -> DataFrame:
    """For every distinct endpoint position of the intervals of each key:
    ``starts_before`` (#starts < pos) and ``ends_upto`` (#ends <= pos).

    Starts and ends are first counted per distinct position (map-side), so a
    bucket of width ``W`` holds at most ``W`` rows whatever the volume; the
    counts before each bucket come from a prefix sum over occupied buckets.
    Returns ``keys + ["pos", "starts_before", "ends_upto"]``.
    """
    # Both endpoints of a row come from one generator, so the input is read once.
    endpoints = F.array(
        F.struct(F.col(start).alias("pos"), F.lit(1).alias("_s"), F.lit(0).alias("_e")),
        F.struct(F.col(end).alias("pos"), F.lit(0).alias("_s"), F.lit(1).alias("_e")),
    )
    events = intervals.select(*keys, F.inline(endpoints))
    per_pos = (
        events.groupBy(*keys, "pos")
        .agg(F.sum("_s").cast("long").alias("_ns"), F.sum("_e").cast("long").alias("_ne"))
        .withColumn("_b", _bucket("pos", width))
    )
    buckets = per_pos.groupBy(*keys, "_b").agg(F.sum("_ns").alias("_bs"), F.sum("_ne").alias("_be"))
    earlier = _prefix_window(keys, "_b", True)
    carry = buckets.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bs").over(earlier), F.lit(0)).alias("_cs"),
        F.coalesce(F.sum("_be").over(earlier), F.lit(0)).alias("_ce"),
    )
    inside = Window.partitionBy(*keys, "_b").orderBy("pos")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_pos.join(carry, [*keys, "_b"], "inner").select(
        *keys,
        "pos",
        (F.col("_cs") + F.coalesce(F.sum("_ns").over(before), F.lit(0))).cast("long").alias("starts_before"),
        (F.col("_ce") + F.sum("_ne").over(upto)).cast("long").alias("ends_upto"),
    )


def merged_blocks(
    intervals: DataFrame,
    keys: list[str],
    start: str = "start",
    end: str = "end",
    merge_touching: bool = True,
    width: int = DAY,
) -> DataFrame:
    """Blocks of merged intervals per key: ``keys + ["block", "start", "end"]``.

    The labels of :func:`merge_blocks` already carry each start's furthest
    end, so no pass over the individual intervals is needed after labelling.
    """
    labels = merge_blocks(intervals, keys, start, end, merge_touching, width)
    return labels.groupBy(*keys, "block").agg(F.min(start).alias(start), F.max("reach").alias(end))

