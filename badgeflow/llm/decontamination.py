"""Benchmark items in documents, also edited ones, by embedding edits into mismatches.

A random walk reads a passage word by word and at each step either stays or moves on,
as a random function of the step and the word says. Two passages that differ by few
edits fall into step again after each, so their readings agree in most places
(the CGK embedding). Each of several tables samples a few places of the reading; windows of
a document as long as an item that agree with it there are candidates. The exact edit
distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.llm.hashing import BYTE_VALUES, mixed, running_sums, slice_hashes

#: Tables, and places of the reading that each samples.
TABLES, SAMPLES = 24, 3
#: Items searched for at once; more are taken in blocks.
BLOCK_ITEMS = 20_000
#: Documents whose words are laid end to end, in UTF-8 bytes.
BATCH_BYTES = 4 << 20
#: Size of the filter for pairs of neighbouring words.
PAIR_BITS = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def words_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters, digits and all beyond ASCII; A-Z as a-z) and their byte offsets."""
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False)).reshape(-1, 2)
    return slice_hashes(running_sums(BYTE_VALUES[data]), edges[:, 0], edges[:, 1]), edges


def _pair_places(words: np.ndarray) -> np.ndarray:
    """Where the pairs of neighbouring words stand in the filter."""
    return ((words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(20)) % np.uint64(PAIR_BITS)


def best_fit(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance between an item and any run of the region, with the run's start and end."""
    steps = np.arange(len(region) + 1)
    cost, start = np.zeros(len(region) + 1, np.int64), steps.copy()
    for i, word in enumerate(item):
        put = np.r_[i + 1, cost[:-1] + (region != word)]
        origin = np.r_[0, start[:-1]]
        better = cost + 1 < put
        put, origin = np.where(better, cost + 1, put), np.where(better, start, origin)
        # Words of the region that the item lacks: the least of what stands to the left plus the distance.
        lead = np.minimum.accumulate((put - steps) * (len(region) + 1) + steps)
        source = lead % (len(region) + 1)
        cost, start = put[source] + steps - source, origin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class Table(NamedTuple):
    """One length of window and one draw of sampled places: the items' samples, place by place."""

    length: int
    seed: int
    places: list[int]
    partial: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray


def read(words: np.ndarray, at: np.ndarray, places: list[int], seed: int, partial: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Walks on from each of the positions; gives the hashed samples of those still in question.

    With ``partial`` a walk ends as soon as no item has its samples so far.
    """
    who, key, seen = np.arange(len(at)), np.full(len(at), seed, np.uint64), []
    for step in range(places[-1] + 1):
        word = words[at]
        if step in places:
            key = mixed(key + word)
            seen.append(key)
            if partial is not None:
                known = partial[len(seen) - 1]
                still = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
                who, key, at, word = who[still], key[still], at[still], word[still]
                if not len(who):
                    break
        at = at + (mixed(word + np.uint64(seed * 1000 + step)) & np.uint64(1)).astype(np.int64)
    return who, key, seen


class Benchmark:
    """Items with their tables, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        self.items = [(i, w) for i, w in ((i, words_of(t)[0]) for i, t in items) if len(w)]
        self.pairs = np.zeros(PAIR_BITS, bool)
        for _, w in self.items:
            self.pairs[_pair_places(w)] = True
        self.longest = max((len(w) for _, w in self.items), default=0)
        sizes = np.array([len(w) for _, w in self.items])
        self.tables: list[Table] = []
        low = 1
        while low <= self.longest:
            high = max(low + 1, low * 6 // 5)
            own = np.flatnonzero((sizes >= low) & (sizes < high))
            if len(own):
                self._add_tables(own, low)
            low = high

    def _add_tables(self, own: np.ndarray, length: int) -> None:
        lists = [np.r_[self.items[k][1], np.zeros(3 * length + 9, np.uint64)] for k in own]
        starts = np.cumsum([0, *(len(x) for x in lists)])[:-1]
        words = np.concatenate(lists)
        for seed in range(1, TABLES + 1):
            # A few neighbouring places, somewhere in the part of the reading that an item of this length fills.
            draw = np.random.default_rng(seed * 7919 + length)
            first = int(draw.integers(0, max(1, 3 * length // 2 - 6)))
            places = sorted((first + draw.choice(8, SAMPLES, replace=False)).tolist()) if length > 4 else [0]
            _, key, seen = read(words, starts, places, seed, None)
            order = np.argsort(key)
            self.tables.append(Table(length, seed, places, [np.unique(s) for s in seen], key[order], own[order]))

    def find(self, texts: list[str | None]) -> list[tuple[int, int, float, int, int]]:
        """(text, item, similarity, start, end) for every item found in a text; byte offsets of its best place."""
        if not self.items:
            return []
        parsed = [words_of(t) for t in texts]
        gap = np.zeros(3 * self.longest + 9, np.uint64)
        words = np.concatenate([x for w, _ in parsed for x in (w, gap)])
        starts = np.cumsum([0, *(len(w) + len(gap) for w, _ in parsed)])
        sums = np.r_[0, np.cumsum(self.pairs[_pair_places(words)])]
        pairs: set[tuple[int, int, int]] = set()
        length, at = 0, np.zeros(0, np.int64)
        for table in self.tables:
            if table.length != length:
                length = table.length
                # Each edit takes two pairs of neighbours at most from those that the item has.
                edits = int((1 - self.similarity) * (max(length + 1, length * 6 // 5) - 1) + 1e-9)
                enough = (sums[length - 1 :] - sums[: len(sums) - length + 1]) >= length - 1 - 2 * edits
                at = np.flatnonzero(enough & (words[: len(enough)] != 0))
            who, key, _ = read(words, at, table.places, table.seed, table.partial)
            low, high = np.searchsorted(table.keys, key), np.searchsorted(table.keys, key, "right")
            for w, a, b in zip(at[who].tolist(), low.tolist(), high.tolist()):
                pairs |= {(int(table.items[k]), w // 8, w) for k in range(a, b)}
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for item, place, at_word in sorted(pairs):
            if (item, place) in tried:
                continue
            tried.add((item, place))
            text = int(np.searchsorted(starts, at_word, "right")) - 1
            own, wanted = parsed[text][0], self.items[item][1]
            slack = len(wanted) // 4 + 8
            low = max(0, at_word - int(starts[text]) - slack)
            region = own[low : low + len(wanted) + 3 * slack]
            if np.isin(wanted, region).mean() < self.similarity - 1e-9:
                continue
            cost, start, end = best_fit(wanted, region)
            like = 1 - cost / len(wanted)
            if like >= self.similarity - 1e-9 and like > best.get((text, item), (0.0,))[0]:
                edges = parsed[text][1]
                best[text, item] = like, int(edges[low + start, 0]), int(edges[low + end - 1, 1])
        return [(t, self.items[i][0], *found) for (t, i), found in sorted(best.items())]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per document and item in it: ``key``, ``text_hash``, ``item_id``, ``similarity``, ``start``, ``end``.

    An item is in a document if some run of words is within ``1 - similarity`` of the item's
    length in word edits; start and end are the UTF-8 byte offsets of the best such run. Null
    and empty texts or items have none. The items are searched for in blocks of about
    ``block_items``; a repeated item or document gives repeated rows.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    blocks = max(1, -(-benchmark.count() // block_items))
    schema = f"`{key}` {slim.schema[0].dataType.simpleString()}, text_hash long, item_id long, similarity double, start long, end long"

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(Benchmark(items, similarity))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, texts = batch.column(0), batch.column(1).to_pylist()
                at, rows = 0, []
                while at < len(texts):
                    end, size = at, 0
                    while end < len(texts) and (end == at or size < BATCH_BYTES):
                        size += len(texts[end] or "")
                        end += 1
                    rows += [(at + t, *r) for t, *r in shared.value.find(texts[at:end])]
                    at = end
                columns = list(zip(*rows)) if rows else [()] * 5
                at_rows = pa.array(columns[0], pa.int64())
                types = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([keys.take(at_rows), batch.column(2).take(at_rows), *(pa.array(c, k) for c, k in zip(columns[1:], types))], [key, "text_hash", "item_id", "similarity", "start", "end"])

        return slim.mapInArrow(found, schema)

    result = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        one = search([tuple(r) for r in rows])
        result = one if result is None else result.unionByName(one)
    return result
