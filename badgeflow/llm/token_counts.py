"""Exact token counts at every prefix of a text.

``prefix_token_counts`` gives, for each code point position of a text, the number
of tokens the byte-level BPE vocabulary needs for the text up to there. Length,
truncation and budget questions are then lookups in that array; nothing is
encoded a second time.

Within one pre-token the counts come from dynamic programming: the last token of
a prefix is the one vocabulary entry that ends there and that BPE would leave
standing beside the last token of the rest. A text's counts are the steps of its
units laid end to end and summed up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
_ENDINGS = r"'s|'t|'re|'ve|'m|'ll|'d"
PRETOKEN = regex.compile(rf"{_ENDINGS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")
#: A run of white space belongs to the word after it, since how the run splits depends on that word.
UNIT = regex.compile(rf"\s+ (?:{_WORDS})|\s+[^\S ](?:{_ENDINGS}|{_WORDS})|{PRETOKEN.pattern}")

#: Units whose steps a worker keeps; beyond that it starts afresh.
CACHE_UNITS = 1_000_000
#: Longer units are counted but not kept.
CACHE_CHARS = 64
#: Above the rank of any merge.
NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes of a text, for one vocabulary file."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        raw = lambda s: bytes(letters[c] for c in s)
        model = spec["model"]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))) if self.specials else None
        specials = set(self.specials)
        self.ids = {raw(s): i for s, i in model["vocab"].items() if s not in specials}
        self.stems = {t[:k] for t in self.ids for k in range(1, len(t))}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self._spines: tuple[dict, dict] = ({}, {})
        self._stands: dict[tuple[bytes, bytes], bool] = {}
        self._steps: dict[str, bytes] = {}

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts of a token at its right (1) or left (0) end, from one byte up, each with the rank of the merge that takes it in."""
        known = self._spines[side].get(token)
        if known is None:
            parts, rank, at = [], NEVER, token
            while True:
                parts.append((at, rank))
                if at not in self.halves:
                    break
                pair = self.halves[at]
                at, rank = pair[side], self.ranks[pair]
            known = self._spines[side][token] = parts[::-1]
        return known

    def _stand_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are: no merge across the seam comes before those within."""
        a, b, i, j = self._spine(left, 1), self._spine(right, 0), 0, 0
        while True:
            (x, next_left), (y, next_right) = a[i], b[j]
            seam = self.ranks.get((x, y), NEVER)
            if seam < next_left and seam <= next_right and seam != NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def pretoken_counts(self, data: bytes) -> list[int]:
        """Token counts of data[:0], data[:1], ... for the bytes of one pre-token."""
        n, ids, stems, stands = len(data), self.ids, self.stems, self._stands
        counts, last = [0] * (n + 1), [b""] * (n + 1)
        for start in range(n):
            before, count = last[start], counts[start] + 1
            for end in range(start + 1, n + 1):
                token = data[start:end]
                if token in ids:
                    if counts[end]:
                        continue
                    if start:
                        fits = stands.get((before, token))
                        if fits is None:
                            fits = stands[before, token] = self._stand_apart(before, token)
                        if not fits:
                            continue
                    counts[end], last[end] = count, token
                elif token not in stems:
                    break
        return counts

    def _unit_steps(self, unit: str) -> bytes:
        """Differences between the counts of successive prefixes of a unit, as signed bytes."""
        data = unit.encode()
        if unit[0] != "'" and not unit[:2].isspace():
            by_byte = self.pretoken_counts(data)
            if len(data) == len(unit):
                counts = by_byte
            else:
                ends = np.cumsum([len(c.encode()) for c in unit])
                counts = [0, *(by_byte[e] for e in ends)]
        else:  # a prefix of these may split otherwise than the whole
            counts = [0] + [sum(self.pretoken_counts(p.encode())[-1] for p in PRETOKEN.findall(unit[:k])) for k in range(1, len(unit) + 1)] if len(unit) <= 64 else self._long_unit(unit)
        return bytes([b - a & 255 for a, b in pairwise(counts)])

    def _long_unit(self, unit: str) -> list[int]:
        """Like the general case, in one pass, for a long run of white space and the word after it."""
        space = len(unit) - len(unit.lstrip())
        if not space:
            ends = np.cumsum([len(c.encode()) for c in unit])
            table = self.pretoken_counts(unit.encode())
            return [0, *(table[e] for e in ends)]
        ends = [0, *np.cumsum([len(c.encode()) for c in unit[:space]])]
        run = self.pretoken_counts(unit[:space].encode())
        counts = [run[e] for e in ends]
        if space < len(unit):
            word = unit[space - 1 :] if unit[space - 1] == " " else unit[space:]
            before = counts[space - 1] + (0 if unit[space - 1] == " " else self.pretoken_counts(unit[space - 1].encode())[-1])
            table = self.pretoken_counts(word.encode())
            ends = np.cumsum([len(c.encode()) for c in word])[len(word) - (len(unit) - space) :]
            counts += [before + table[e] for e in ends]
        return counts

    def _plain(self, text: str) -> np.ndarray:
        """Counts of text[:1], text[:2], ... where no special token's string is complete."""
        units = UNIT.findall(text)
        steps = self._steps
        try:
            joined = b"".join(map(steps.__getitem__, units))
        except KeyError:
            if len(steps) > CACHE_UNITS:
                steps.clear()
            own = {}
            for u in set(units):
                if u not in steps:
                    (steps if len(u) <= CACHE_CHARS else own)[u] = self._unit_steps(u)
            joined = b"".join([steps[u] if u in steps else own[u] for u in units])
        return np.frombuffer(joined, np.int8).cumsum(dtype=np.int32)

    def counts(self, text: str) -> np.ndarray:
        """Entry k: tokens of text[:k], from 0 to len(text)."""
        out = np.zeros(len(text) + 1, np.int32)
        at = base = 0
        for m in self._special.finditer(text) if self._special else ():
            inside = self._plain(text[at : m.end() - 1])
            out[at + 1 : m.end()] = base + inside
            base = int(out[m.start()]) + 1 if m.start() > at else base + 1
            out[m.end()] = base
            at = m.end()
        if at < len(text):
            out[at + 1 :] = base + self._plain(text[at:])
        return out


def chars_within(counts: np.ndarray, budget: int) -> int:
    """Length of the longest prefix that needs at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


_counters: dict[str, PrefixCounter] = {}


def _counter(vocabulary_file: str) -> PrefixCounter:
    if vocabulary_file not in _counters:
        _counters[vocabulary_file] = PrefixCounter(vocabulary_file)
    return _counters[vocabulary_file]


def _per_text(docs: DataFrame, key: str, text: str, schema: str, one) -> DataFrame:
    """One output row per document; ``one`` turns a text into the values after the key."""
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = one()
        for batch in batches:
            found = [work(t or "") for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), *(pa.array([r[k] for r in found]) for k in range(len(names)))]
            if found:
                yield pa.RecordBatch.from_arrays(columns, [key, *names])

    slim = docs.select(F.col(key), F.col(text).alias("text"))
    return slim.mapInArrow(rows, f"`{key}` {slim.schema[0].dataType.simpleString()}, {schema}")


def prefix_token_counts(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``prefix_tokens``: array entry k is the token count of the first k code points.

    A null text counts as empty (one entry, 0). Repeated rows give repeated rows;
    other columns of ``docs`` are ignored.
    """

    def work():
        counter = _counter(vocabulary_file)
        return lambda t: (counter.counts(t),)

    return _per_text(docs, key, text, "prefix_tokens array<int>", work)


def token_budget(docs: DataFrame, limit: int, vocabulary_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit``.

    All are read off the text's prefix counts: the total is the last entry and
    ``chars_within_limit`` is the longest prefix of at most ``limit`` tokens. A null
    text counts as empty. The vocabulary is byte_bpe_50k.json in TOKENIZER_DIR unless
    a file is given.
    """
    vocabulary = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def work():
        counter = _counter(vocabulary)

        def one(t: str):
            counts = counter.counts(t)
            n = int(counts[-1])
            return len(t.encode()), n, n > limit, len(t) if n <= limit else chars_within(counts, limit)

        return one

    return _per_text(docs, key, text, "n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long", work)
