"""Importance resampling: documents drawn so that together they resemble target texts.

Words and runs of words are hashed into buckets. How much more often a bucket occurs in
the target texts than in the documents is its gain, a document's weight is the mean gain
of its features, and a seeded Gumbel draw on top of the weights picks documents without
replacement in proportion to their likelihood ratio.

Texts are read as UTF-8 bytes. One table lower-cases letters and blanks separators,
splitting at blanks gives the words, and a word's checksum seeds that of the next, so a run
costs one more checksum instead of a string of its own. Tasks count buckets; Spark adds
the counts up. Only the bucket table, whose size is a parameter, passes the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from badgeflow.runtime import checkpoint_root

#: For each byte: A-Z in lower case; digits, a-z and all bytes of non-ASCII characters as they are; else a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature, repeats included."""
        words = (text or b"").translate(WORD_BYTES).split()
        sums = list(map(crc32, words))
        found = sums[:]
        following = [b" " + w for w in words]
        for n in range(1, self.longest):
            sums = list(map(crc32, following[n:], sums))
            found += sums
        return len(words), np.array(found, np.int64) % self.buckets


def bucket_counts(texts: DataFrame, features: Features, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for data in batch.column(0):
                found.update(features.of(data.as_py())[1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    parts = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket int, n long")
    totals = np.zeros(features.buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size, whole, aimed = len(everywhere), int(everywhere.sum()), int(target.sum())
    ratios = (
        float(t + 1) * (whole + size) / (float(s + 1) * (aimed + size)) for s, t in zip(everywhere.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel(seed: int, key: object) -> int:
    """A thousand times a Gumbel-distributed number that follows from seed and key, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scorer(features: Features, gains: np.ndarray, seed: int) -> Callable[[object, bytes | None], tuple[int, int, int, int]]:
    """From key and text to the numbers of words and features, the weight and the score."""

    def score(key: object, text: bytes | None) -> tuple[int, int, int, int]:
        words, found = features.of(text)
        weight = int(gains[found].sum()) // len(found) if len(found) else 0
        return words, len(found), weight, weight + gumbel(seed, key)

    return score


def _numbered(ordered: DataFrame) -> DataFrame:
    """Adds ``place`` (from 0) to the rows of a sorted, checkpointed table and ``n_drawable`` in all of it.

    Row numbers within the stored partitions are known at once; only the partitions' sizes are summed.
    """
    placed = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("drawable").alias("able"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("able").over(Window.partitionBy()).alias("n_drawable")
    )
    return placed.join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("at").bitwiseAND(2**33 - 1))


def _gains(docs: DataFrame, target: DataFrame, features: Features, text: str) -> np.ndarray:
    return bucket_gains(bucket_counts(docs, features, text), bucket_counts(target, features, text))


def _ranks(docs: DataFrame, gains: np.ndarray, percent: int, min_words: int, features: Features, seed: int, key: str, text: str) -> DataFrame:
    score = _scorer(features, gains, seed)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            found = [score(k.as_py(), t.as_py()) for k, t in zip(batch.column(0), batch.column(1))]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4
            order = pa.array(range(seen, seen + len(found)), pa.int64())
            seen += len(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, order], [key, *numbers, "row"])

    numbers = ["n_words", "n_features", "weight", "score"]
    slim = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    schema = f"`{key}` {slim.schema[0].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in [*numbers, "row"])
    checkpoint_root(docs.sparkSession)
    # Sorting reads its input twice, first for the ranges, so the scores are stored before.
    scored = slim.mapInArrow(rows, schema).withColumn("drawable", F.col("n_words") >= min_words).checkpoint()
    # The row's number in its task comes last, so that a mass of repeated rows spreads over several ranges.
    ordered = scored.orderBy(F.desc("drawable"), F.desc("score"), F.col(key).asc_nulls_last(), "row").checkpoint()
    drawn = F.col("drawable") & (F.col("place") < F.floor(F.col("n_drawable") * percent / 100))
    return _numbered(ordered).select(key, "n_features", "weight", "score", F.when(drawn, F.col("place") + 1).alias("rank"), "n_words")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, features: Features = Features(),
    seed: int = 7, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score``, its ``rank`` in the draw (null if not drawn) and ``n_words``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, highest scores first,
    ties to the smaller key. A null or empty text has no features and weight 0. Rows without a
    key share one random number and come last among ties; repeated rows are drawn one by one.
    Other columns are ignored. Without target texts all buckets count as unseen there; without
    documents the result is empty.
    """
    return _ranks(docs, _gains(docs, target, features, text), percent, min_words, features, seed, key, text)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, features: Features = Features(),
    seed: int = 7, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The drawn documents, with all their columns and in no order.

    The same draw as :func:`importance_ranks`. Texts are not shuffled: each document is scored
    again and kept if it isn't behind the last one drawn. Rows that repeat the last one come along.
    """
    gains = _gains(docs, target, features, text)
    last = _ranks(docs, gains, percent, min_words, features, seed, key, text).where("rank is not null").orderBy(F.desc("rank")).first()
    if last is None:
        return docs.limit(0)
    score = _scorer(features, gains, seed)
    place = lambda points, k: (-points, k is None, k)
    limit = place(last["score"], last[key])
    key_at, text_at = docs.columns.index(key), docs.columns.index(text)

    def keep(k: object, data: bytes | None) -> bool:
        words, _, _, points = score(k, data)
        return words >= min_words and (place(points, k) == limit or place(points, k) < limit)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary())
            yield batch.filter(pa.array([keep(k.as_py(), t.as_py()) for k, t in zip(batch.column(key_at), texts)], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
