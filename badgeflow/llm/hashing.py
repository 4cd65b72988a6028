"""Rolling hashes of byte strings, sorted hash lists as compact blobs, and ranges of keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's factor and of its inverse, 0 to n at least."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(2 * n, 1 << 16)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking number for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any slice of ``values`` follows at once."""
    return np.r_[np.uint64(0), np.cumsum(values * powers_to(len(values))[0][: len(values)])]


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end]; equal slices have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers_to(len(sums))[1][starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all slices of one width. Not as well mixed as ``slice_hashes``, but faster."""
    n = len(sums) - width
    x = (sums[width:] - sums[:n]) * powers_to(len(sums))[1][:n]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as differences, byte plane by byte plane, which compresses well."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of so many equal ranges of 64-bit numbers begins in an ascending array; one more for its end."""
    limits = np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)
    return np.r_[np.searchsorted(hashes, limits), len(hashes)]


#: Keys looked at for each range; so ranges differ in size by a few tenths.
KEYS_PER_RANGE = 50


def range_starts(docs: DataFrame, key: str, parts: int) -> list:
    """Keys at which up to ``parts`` ranges of about equally many rows begin; the first is the least key.

    Keys are numbers or texts. The ranges follow from a sample of keys, chosen by their hashes.
    """
    low, n = docs.agg(F.min(key), F.count(key)).first()
    if low is None:
        return []
    wanted = parts * KEYS_PER_RANGE
    keys = docs.select(F.col(key).alias("key")).where("key is not null")
    if n > wanted:
        keys = keys.where(F.xxhash64("key") < (wanted << 64) // n - (1 << 63))
    found = sorted(r[0] for r in keys.collect())
    return sorted({low, *(found[k * len(found) // parts] for k in range(parts) if found)})


def range_of(key: str, starts: list) -> Column:
    """The number of a row's range; rows without a key are in the last.

    A key is compared with the starts of groups of ranges, and then with those in its group.
    """
    if not starts:
        return F.lit(0)
    size = max(1, round(len(starts) ** 0.5))
    groups = [starts[k : k + size] for k in range(0, len(starts), size)]
    upto = lambda values: F.size(F.filter(values, lambda s: s <= F.col(key)))
    group = F.greatest(upto(F.array(*(F.lit(g[0]) for g in groups))), F.lit(1)) - 1
    inner = F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group)
    return F.when(F.col(key).isNull(), len(starts) - 1).otherwise(group * size + upto(inner) - 1)
