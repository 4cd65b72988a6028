"""Lempel-Ziv phrase fingerprints: texts that compress alike have alike fingerprints.

A text is parsed into dictionary phrases: each is the longest phrase seen before in
the text plus one symbol. The phrases are hashed and one minimum hash is kept for
each of 256 slots. The share of equal slots estimates how much two phrase sets have
in common, as the gain of compressing the texts together would.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.llm.hashing import mixed, range_of, range_starts, running_sums, slice_hashes

#: Symbols: up to four word characters or one other, with the white space before them.
SYMBOL = re.compile(r"\s*(?:\w{1,4}|[^\w\s])|\s+")
SLOTS = 256


class Phrases:
    """The parse of one text, which texts with the same beginning can take up."""

    def __init__(self, text: str):
        self.text = text
        self.symbols = SYMBOL.findall(text)
        self.seen: set[str] = set()
        self.lengths: list[int] = []

    def _parse(self, symbols: list[str], phrase: str = "") -> str:
        seen, add, length = self.seen, self.seen.add, self.lengths.append
        for s in symbols:
            phrase += s
            if phrase not in seen:
                add(phrase)
                length(len(phrase))
                phrase = ""
        return phrase

    def with_ending(self, kept: int, ending: str) -> tuple[bytes, bytes]:
        """Fingerprints of the text and of its first ``kept`` characters followed by ``ending``."""
        sizes = np.cumsum([len(s) for s in self.symbols]) if self.symbols else np.zeros(0, int)
        shared = int(np.searchsorted(sizes, kept))  # symbols that end before the edit don't depend on it
        at = int(sizes[shared - 1]) if shared else 0
        phrase = self._parse(self.symbols[:shared])
        other = Phrases.__new__(Phrases)
        other.text = self.text[:kept] + ending
        other.seen, other.lengths = set(self.seen), list(self.lengths)
        self._parse(self.symbols[shared:], phrase)
        other._parse(SYMBOL.findall(other.text, at), phrase)
        return self.signature(), other.signature()

    def signature(self) -> bytes:
        """One byte per slot: 0 if no phrase fell into it, else drawn from its least hash."""
        slots = np.zeros(SLOTS, np.uint8)
        if self.lengths:
            points = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            ends = np.cumsum(self.lengths)
            starts = ends - self.lengths
            hashes = np.sort(slice_hashes(running_sums(mixed(points + np.uint64(1))), starts, ends))
            slot, first = np.unique(hashes >> np.uint64(56), return_index=True)
            slots[slot.astype(int)] = hashes[first] % np.uint64(255) + np.uint64(1)
        return slots.tobytes()


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of one text; null counts as empty."""
    whole = Phrases(text or "")
    whole._parse(whole.symbols)
    return whole.signature()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common phrases, 0 to 1; 1 for two empty texts, 0 for one."""
    if a == b:
        return 1.0
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    used = int(((x | y) > 0).sum())
    same = int(((x == y) & (x > 0)).sum()) / used
    return max(0.0, (same - 1 / 255) / (1 - 1 / 255))


def in_order(docs: DataFrame, key: str, text: str, parts: int) -> DataFrame:
    """Rows dealt to ranges of ``key``, sorted, each range followed by the first rows of the next.

    Columns: part, borrowed, key, text. The last range is followed by the first rows of
    all, so each row's successor stands below it. Rows without a key come last; rows with
    equal keys are ordered by their text.
    """
    slim = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    starts = range_starts(slim, "key", parts)
    part = range_of("key", starts)
    places = F.array(F.struct(part.alias("part"), F.lit(0).alias("borrowed")))
    if len(starts) > 1:
        before = F.when(part == 0, len(starts) - 1).otherwise(part - 1)
        borrowed = F.array(F.struct(before.alias("part"), F.lit(1).alias("borrowed")))
        places = F.when(F.col("key").isin(starts), F.concat(places, borrowed)).otherwise(places)
    dealt = slim.select(F.explode(places).alias("place"), "key", "text").select("place.*", "key", "text")
    return dealt.repartitionById(max(len(starts), 1), F.col("part")).sortWithinPartitions("part", "borrowed", F.col("key").asc_nulls_last(), F.xxhash64("text"))


def successor_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprints of each text and of its edited form, and their likeness.

    The edited text has its last quarter replaced by as much of the beginning of the next
    document, in ascending order of ``key``; the first follows the last. Columns: key,
    n_chars, edited_sha256, fingerprint, edited_fingerprint (base64), near_edited,
    near_next. Null texts count as empty; a null key comes last; repeated rows are
    separate documents. An empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [key, *"n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next".split()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        done: list[tuple] = []

        def finish(row: tuple, following: str) -> None:
            k, t = row
            kept = len(t) - len(t) // 4
            own, edited = Phrases(t).with_ending(kept, following[: len(t) - kept])
            new = t[:kept] + following[: len(t) - kept]
            done.append((k, len(t), hashlib.sha256(new.encode()).hexdigest(), own, edited, likeness(own, edited), following))

        def ready(final: bool) -> Iterator[pa.RecordBatch]:
            """Rows whose successor's fingerprint is known: the next row's, or computed for the last of a range."""
            out = []
            for i, r in enumerate(done):
                if i + 1 < len(done):
                    after = done[i + 1][3]
                elif final:
                    after = fingerprint(r[6])
                else:
                    break
                out.append((*r[:3], base64.b64encode(r[3]).decode(), base64.b64encode(r[4]).decode(), r[5], likeness(r[3], after)))
            del done[: len(out)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        for batch in batches:
            types[0] = batch.column(2).type
            for borrowed, k, t in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if borrowed and last is None:
                    continue
                if last is not None:
                    finish(last, t)
                first, last = t if first is None else first, None if borrowed else (k, t)
            yield from ready(False)
        if last is not None:  # one range only
            finish(last, first)
        yield from ready(True)

    return in_order(docs, key, text, parts).mapInArrow(rows, schema)
