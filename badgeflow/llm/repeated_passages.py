"""Removal of passages that an earlier document has, by hashes of suffixes to the depth of a passage.

The repeated windows are those that sorting all suffixes to that depth would leave in equal groups.
Hashes find them without moving every suffix, in two passes. The first goes by the leading bytes: of each
window it looks at the suffix whose leading bytes hash lowest, so equal windows look at equal suffixes. A
suffix that is alone with its leading bytes is done. The second pass takes what is left to full depth.

Documents are dealt to ranges of their keys. A range sends each prefix once, sorted, and
gets back one bit for each, so a passage that a third of all documents share weighs no
more than the number of ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.llm.hashing import BYTE_VALUES, bucket_edges, pack_sorted, range_of, range_starts, running_sums, slice_hashes, unpack_sorted, window_hashes

#: UTF-8 bytes that a range of documents should have.
RANGE_BYTES = 8 << 20


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


class Suffixes:
    """The suffixes of one document that the sort looks at."""

    def __init__(self, data: bytes, depth: int):
        self.depth, self.lead = depth, depth // 2
        self.sums = running_sums(BYTE_VALUES[np.frombuffer(data, np.uint8)])
        self.windows = max(0, len(data) - depth + 1)

    def leading(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the leading bytes that hash lowest in some window."""
        if not self.windows:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = window_hashes(self.sums, self.lead)
        width = self.depth - self.lead + 1
        least = _least_in_window(hashes, width)
        ends = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(hashes == ~_least_in_window(~np.r_[ends, least, ends], width))
        return chosen.astype(np.int32), hashes[chosen]

    def whole(self) -> np.uint64:
        """Hash of the whole text."""
        end = len(self.sums) - 1
        return slice_hashes(self.sums, np.array([0]), np.array([end]))[0] ^ np.uint64(end << 1)

    def windows_over(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that hold the leading bytes at one of the places."""
        change = np.zeros(self.windows + 1, np.int32)
        np.add.at(change, np.maximum(places - (self.depth - self.lead), 0), 1)
        np.add.at(change, np.minimum(places + 1, self.windows), -1)
        starts = np.flatnonzero(np.cumsum(change[:-1]) > 0).astype(np.int32)
        return starts, slice_hashes(self.sums, starts, starts + self.depth)


def _first_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, each entry's index among them, and the first and last owner of each; owners ascend."""
    distinct, first, index = np.unique(hashes, return_index=True, return_inverse=True)
    last = np.zeros(len(distinct), owners.dtype)
    last[index] = owners  # later entries overwrite
    return distinct, index.astype(np.int32), owners[first] if len(first) else owners[:0], last


class Range:
    """The documents of one range in order, and the two passes over them."""

    def __init__(self, rows: pd.DataFrame, depth: int):
        self.rows = rows.sort_values("key", na_position="last", kind="stable").reset_index(drop=True)
        keys = self.rows["key"]
        self.rank = (keys.ne(keys.shift()) & ~(keys.isna() & keys.shift().isna())).cumsum().to_numpy(np.int32)
        self.depth = depth
        places, hashes, whole = [], [], []
        for s in self._suffixes():
            at, found = s.leading()
            places.append(at)
            hashes.append(found)
            whole.append(s.whole())
        self.places = places
        self.sizes = [len(p) for p in places]
        # Part of the bits tells leading bytes apart well enough; the second pass is what decides.
        # Whole texts are entries too, odd ones, so that copies needn't be taken to full depth.
        sent = np.concatenate([*hashes, np.zeros(0, np.uint64)]) >> np.uint64(16) << np.uint64(16)
        owners = np.r_[np.repeat(self.rank, self.sizes), self.rank]
        sent = np.r_[sent, np.array(whole, np.uint64) | np.uint64(1)]
        order = np.argsort(owners, kind="stable")
        index = np.empty(len(sent), np.int32)
        self.leading, index[order], first, last = _first_owner(sent[order], owners[order])
        self.shared_here = first < last
        self.leading_index, self.whole_index = index[: len(sent) - len(whole)], index[len(sent) - len(whole) :]
        self.copied_here = first[self.whole_index] < self.rank

    def _suffixes(self) -> Iterator[Suffixes]:
        """One document at a time, since the sums take eight bytes for each of the text's."""
        return (Suffixes((t or "").encode("utf-8", "surrogatepass"), self.depth) for t in self.rows["text"])

    def second_pass(self, shared: np.ndarray, earlier: np.ndarray) -> None:
        """Full windows over leading bytes that more than one document has, but for copies of earlier texts."""
        kept = (shared | self.shared_here)[self.leading_index]
        self.copies = self.copied_here | earlier[self.whole_index]
        none = np.zeros(0, np.int32), np.zeros(0, np.uint64)
        parts = np.split(kept, np.cumsum(self.sizes)[:-1])
        found = [none if copy or not k.any() else s.windows_over(p[k]) for s, p, k, copy in zip(self._suffixes(), self.places, parts, self.copies)]
        self.starts = [s for s, _ in found]
        counts = [len(s) for s in self.starts]
        self.owners = np.repeat(self.rank, counts)
        self.full, self.full_index, self.first, _ = _first_owner(np.concatenate([h for _, h in found]), self.owners)
        self.splits = np.cumsum(counts)[:-1]


def _packets(part: int, hashes: np.ndarray, buckets: int) -> pd.DataFrame:
    edges = bucket_edges(hashes, buckets)
    rows = [(k, part, pack_sorted(hashes[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pd.DataFrame(rows, columns=["bucket", "part", "data"])


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """For each packet two bits per hash: whether another range has it too, and whether an earlier one has."""
    rows = rows.sort_values("part")
    lists = [unpack_sorted(d) for d in rows["data"]]
    hashes = np.concatenate(lists)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    earlier = np.zeros(len(hashes), bool)
    earlier[order[1:]] = same
    other = earlier.copy()
    other[order[:-1]] |= same
    splits = np.cumsum([len(x) for x in lists])[:-1]
    packed = lambda found: [np.packbits(m).tobytes() for m in np.split(found, splits)]
    return pd.DataFrame({"bucket": rows["bucket"], "part": rows["part"], "size": [len(x) for x in lists], "other": packed(other), "earlier": packed(earlier)})


def _mask(answers: pd.DataFrame, column: str) -> np.ndarray:
    """The bits of all packets of a range, in the order of its hashes."""
    answers = answers.sort_values("bucket")
    bits = [np.unpackbits(np.frombuffer(d, np.uint8), count=n) for d, n in zip(answers[column], answers["size"])]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def removed_runs(starts: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Maximal runs covered by windows of ``depth`` that begin at ``starts`` (ascending)."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > depth)
    return list(zip(starts[np.r_[0, new + 1]].tolist(), (starts[np.r_[new, len(starts) - 1]] + depth).tolist()))


def remove_repeated(docs: DataFrame, depth: int = 50, key: str = "doc_id", text: str = "text", parts: int | None = None, as_text: bool = False) -> DataFrame:
    """Per document ``text_hash``, ``n_bytes``, ``spans`` (byte offsets start, end) and ``kept`` (the bytes left).

    A byte goes if a run of ``depth`` bytes that covers it also starts in a document with a
    smaller key. Texts are judged as UTF-8 as they came, each for itself. Null texts count
    as empty; documents with equal keys don't remove from each other; those without a key
    come last. An empty table gives an empty result. With ``as_text`` what is left is a
    string, without characters that lost a byte. ``text_hash`` is Spark's xxhash64 of the
    whole text: with the key it tells rows apart.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if parts is None:
        parts = max(buckets, int((slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES))
    buckets = max(buckets, parts)
    dealt = slim.withColumn("part", range_of("key", range_starts(slim, "key", parts)))
    kind = slim.schema[0].dataType.simpleString()

    def leading(rows: pd.DataFrame) -> pd.DataFrame:
        return _packets(int(rows["part"].iloc[0]), Range(rows, depth).leading, buckets)

    def full(rows: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        own = Range(rows, depth)
        own.second_pass(_mask(shared, "other"), _mask(shared, "earlier"))
        return _packets(int(rows["part"].iloc[0]), own.full, buckets)

    def removed(rows: pd.DataFrame, both: pd.DataFrame) -> pd.DataFrame:
        own = Range(rows, depth)
        one = both[both["level"] == 1]
        own.second_pass(_mask(one, "other"), _mask(one, "earlier"))
        earlier = _mask(both[both["level"] == 2], "earlier")
        gone = earlier[own.full_index] | (own.first[own.full_index] < own.owners) if len(own.full) else np.zeros(0, bool)
        out = []
        for t, starts, hit, copy in zip(own.rows["text"], own.starts, np.split(gone, own.splits), own.copies):
            data = (t or "").encode("utf-8", "surrogatepass")
            runs = [(0, len(data))] if copy and len(data) >= depth else removed_runs(starts[hit], depth)
            ends = [0, *(e for _, e in runs)]
            kept = b"".join(data[a:b] for a, b in zip(ends, [*(s for s, _ in runs), len(data)]))
            out.append((len(data), [{"start": s, "end": e} for s, e in runs], kept.decode("utf-8", "ignore") if as_text else kept))
        done = pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])
        done.insert(0, "key", own.rows["key"])
        done.insert(1, "text_hash", own.rows["text_hash"])
        return done

    packet = "bucket int, part int, data binary"
    answer = "bucket int, part int, size int, other binary, earlier binary"
    first = dealt.groupBy("part").applyInPandas(leading, packet).groupBy("bucket").applyInPandas(_answers, answer)
    none = lambda rows, shared: full(rows, shared) if len(rows) else pd.DataFrame(columns=["bucket", "part", "data"])
    second = dealt.groupBy("part").cogroup(first.groupBy("part")).applyInPandas(none, packet).groupBy("bucket").applyInPandas(_answers, answer)
    both = first.withColumn("level", F.lit(1)).unionByName(second.withColumn("level", F.lit(2)))
    result = dealt.groupBy("part").cogroup(both.groupBy("part")).applyInPandas(removed, f"key {kind}, text_hash long, n_bytes long, spans array<struct<start: int, end: int>>, kept {'string' if as_text else 'binary'}")
    return result.withColumnRenamed("key", key)
