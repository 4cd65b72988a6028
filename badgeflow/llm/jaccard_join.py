"""Documents whose sets of word n-grams overlap, by T-occurrence search.

Two sets that are alike enough differ in few members. Dealt into one segment more than
that, some segment is the same in both. Equal segments tie documents into blocks; all
links lie inside blocks. There each document is a query on inverted lists: the short
lists are merged, the long ones only probed for the documents that can still reach the
overlap they need (DivideSkip). Large blocks are searched piece against piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.llm.components import connected
from badgeflow.llm.hashing import BYTE_VALUES, bucket_edges, mixed, running_sums, slice_hashes
from badgeflow.runtime import checkpoint_root

#: Shingles of sets searched together in one task; larger blocks are cut.
PIECE = 1_500_000
#: A list counts as long if it has so many times the entries of the query's middle list.
LONG = 8
#: Members of a segment that counts, where a set has many.
LEAST = 4
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(text: str | None, size: int) -> np.ndarray:
    """Ascending hashes of a text's distinct runs of ``size`` words; of the whole if it has fewer words.

    Words stand between ASCII white space; A-Z count as a-z.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = slice_hashes(running_sums(BYTE_VALUES[data]), edges[::2], edges[1::2])
    n = len(words)
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total + words[k : n - size + 1 + k])
    return np.unique(total)


def node_of(members: np.ndarray) -> int:
    """One number for a set; equal sets have the same."""
    return int(mixed(np.array([mixed(members).sum() + np.uint64(len(members))]))[0].astype(np.int64))


def size_classes(limit: int) -> list[int]:
    """Where classes of set sizes begin, each half as large again as the one before."""
    out = [1]
    while out[-1] <= limit:
        out.append(max(out[-1] + 1, out[-1] * 3 // 2))
    return out


CLASSES = np.array(size_classes(1 << 40))


def segment_hashes(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments of a set; two sets that link share one at least.

    If percent/100 of the union is common, at most (100 - percent) / percent of the smaller
    set's size are in one set only. Sets near the end of a size class are also dealt out
    as the next class is. Where there are many segments, those of under ``LEAST`` members are
    left out, since a line that many documents share fills them alone; smaller sets are dealt
    several times, so that two sets just at the limit miss each other with a chance of about
    one in a hundred thousand, and likelier ones never in practice.
    """
    n = len(members)
    own = int(np.searchsorted(CLASSES, n, "right")) - 1
    out = []
    for c in (own, own + 1):
        if c > own and n * 100 // percent < CLASSES[c]:
            break
        parts = int((CLASSES[c + 1] - 1) * (100 - percent) // percent) + 1
        for turn in range(0 if parts == 1 else 4 if parts <= 32 else 2 if parts <= 64 else 1):
            place = mixed(members + np.uint64(turn + 1)) % np.uint64(parts)
            order = np.argsort(place, kind="stable")
            seg, first = np.unique(place[order], return_index=True)
            sums = np.add.reduceat(mixed(members[order]), first)
            hashes = mixed(sums + mixed(seg + np.uint64(c << 32) + np.uint64(turn << 56)))
            out.append(hashes[np.diff(first, append=n) >= LEAST] if parts > 16 else hashes)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys and nodes, and for each the least node with its key."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return keys, nodes, nodes[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))] if len(keys) else nodes


def candidate_links(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Links (a, b) between sets with an equal segment, a star for each segment."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, seen = [], [], set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                members = shingles(text, size)
                if len(members) and (node := node_of(members)) not in seen:
                    seen.add(node)
                    keys.append(segment_hashes(members, percent))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
        if not keys:
            return
        key, node, least = _stars(np.concatenate(keys), np.concatenate(nodes))
        own = np.unique(np.stack([node, least])[:, node != least], axis=1)
        one = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
        key, node = key[one], node[one]  # a segment leaves the task once, however many sets have it
        edges = bucket_edges(key, buckets)
        rows = [(k, key[a:b].tobytes(), node[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        for at in range(0, own.shape[1], 100_000):
            part = own[:, at : at + 100_000]
            rows.append((-1 - int(part[0, 0] % buckets), part[0].tobytes(), part[1].tobytes()))
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array([row[0]], pa.int32()), pa.array([row[1]], pa.binary()), pa.array([row[2]], pa.binary())], ["bucket", "keys", "nodes"])

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        y = np.frombuffer(b"".join(rows["nodes"]), np.int64)
        if rows["bucket"].iloc[0] < 0:  # links found within one task
            return pd.DataFrame({"a": x.astype(np.int64), "b": y})
        _, node, least = _stars(x, y)
        pairs = np.unique(np.stack([node, least])[:, node != least], axis=1)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    dealt = docs.select("text").mapInArrow(segments, "bucket int, keys binary, nodes binary")
    return dealt.groupBy("bucket").applyInPandas(links, "a long, b long")


def t_occurrence(sets: list[np.ndarray], queries: np.ndarray, targets: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query set the target sets after it (or all, in another piece) that link with it.

    ``queries`` and ``targets`` mark sets; a pair that is marked both ways is met once.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    begin = np.flatnonzero(np.diff(tokens[order], prepend=tokens[order][:1] + np.uint64(1)))
    lengths = np.diff(begin, append=len(order))
    lists = np.empty(len(tokens), np.int64)
    lists[order] = np.repeat(np.arange(len(begin)), lengths)
    owners = owners[order]
    places = np.repeat(np.arange(len(begin)), lengths) * len(sets) + owners  # ascending: for probes
    starts = np.r_[0, np.cumsum(sizes)]
    for q in np.flatnonzero(queries):
        n = int(sizes[q])
        own = lists[starts[q] : starts[q + 1]]
        own = own[lengths[own] > 1]
        needed = -(-percent * n // 100)
        if len(own) < needed or not n:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        far = np.searchsorted(lengths[own], LONG * lengths[own[len(own) // 2]], "right")
        long = min(needed - 1, len(own) - int(far))
        short, long_lists = own[: len(own) - long], own[len(own) - long :]
        count = lengths[short]
        at = np.repeat(begin[short] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        found = np.flatnonzero((common >= needed - long) & targets)
        found = found[(found > q) | ((found < q) & ~(queries[found] & targets[q]))]
        if not len(found):
            continue
        common = common[found]
        if long:
            probes = (long_lists[:, None] * len(sets) + found).ravel()
            hit = np.searchsorted(places, probes)
            common = common + (places[np.minimum(hit, len(places) - 1)] == probes).reshape(long, -1).sum(0)
        linked = found[100 * common >= percent * (n + sizes[found] - common)]
        if len(linked):
            yield int(q), linked


def jaccard_classes(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``text_hash``, ``n_shingles``, ``component_id``, ``n_links`` and ``first``.

    Documents link if percent/100 of the union of their shingles is common. The component is
    the least key that can be reached over links, the document's own included; ``n_links``
    counts the other sets that its set links with (equal sets are one). Documents without
    words link with nothing. Null texts count as empty; null keys never name a component
    unless all of its keys are null. ``first`` marks the document of a component that has the least
    key, then the least hash of its text; rows that repeat both are marked alike.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([node_of(s) if len(s) else None for s in found], pa.int64()), pa.array(map(len, found), pa.int64()), batch.column(2)], ["key", "node", "n_shingles", "text_hash"])

    kind = slim.schema[0].dataType.simpleString()
    nodes = slim.mapInArrow(sized, f"key {kind}, node long, n_shingles long, text_hash long").checkpoint()
    # Keys may be null or repeated; with the hash they stand for one text. Null keys come last.
    row = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")

    blocks = connected(candidate_links(slim, shingle, percent, buckets)).checkpoint()
    # Only sets of like size can link, so a block is searched by size class, as in segment_hashes.
    one_each = nodes.where("node is not null").groupBy("node").agg(F.min(row).alias("key"), F.first("n_shingles").alias("n"))
    starts = F.array(*(F.lit(int(c)) for c in CLASSES))
    own = F.size(F.filter(starts, lambda c: c <= F.col("n")))
    later = F.floor(F.col("n") * 100 / percent) >= F.element_at(starts, own + 1)
    classes = F.when(later, F.array(own, own + 1)).otherwise(F.array(own))
    spread = blocks.join(one_each, "node").select("node", "key", "n", own.alias("own"), "component", F.explode(classes).alias("class"))
    spread = spread.select("node", "key", "n", (F.col("own") == F.col("class")).alias("home"), F.xxhash64("component", "class").alias("block")).checkpoint()
    pieces = spread.groupBy("block").agg(F.count("*").alias("sets"), F.sum("n").alias("n"), F.max("home").alias("home")).where("sets > 1 and home").select("block", F.ceil(F.col("n") / PIECE).alias("pieces"))
    small = 1 + (spread.agg(F.sum("n")).first()[0] or 0) // PIECE
    lone = F.col("pieces") == 1
    placed = spread.join(pieces, "block").withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), (F.col("pieces") - 1).cast("int")), lambda j: F.struct(F.least("piece", j).alias("i"), F.greatest("piece", j).alias("j")))
    placed = placed.select("node", "key", "home", "piece", "block", F.when(lone, F.pmod("block", F.lit(small))).otherwise(F.col("block")).alias("task"), lone.alias("lone"), F.explode(meets).alias("meets"))
    wanted = placed.groupBy("key", "node").agg(F.collect_list(F.struct("lone", "task", "block", "home", "piece", "meets")).alias("places"))
    gathered = slim.select(row.alias("key"), "text").join(wanted, "key").select("node", "text", F.explode("places").alias("place")).select("node", "text", "place.*").select("node", "text", "lone", "task", "block", "home", "piece", "meets.i", "meets.j")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["node", "block"])  # repeated rows have the same text
        members = {n: shingles(t, shingle) for n, t in zip(rows["node"], rows["text"])}
        out = [searched(own, members) for _, own in rows.groupby("block") if len(own) > 1]
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "n_links": []})

    def searched(rows: pd.DataFrame, members: dict[int, np.ndarray]) -> pd.DataFrame:
        node, piece, home = (rows[c].to_numpy() for c in ("node", "piece", "home"))
        label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        i, j = rows["i"].iloc[0], rows["j"].iloc[0]
        for q, linked in t_occurrence([members[n] for n in node], piece == i, piece == j, percent):
            linked = linked[home[q] | home[linked]]  # two guests meet at home
            if not len(linked):
                continue
            links[q] += len(linked)
            links[linked] += 1
            apart = np.unique(label[np.r_[q, linked]])
            if len(apart) > 1:
                label[np.isin(label, apart)] = apart[0]
        kept = links > 0
        return pd.DataFrame({"a": node[kept], "b": node[label[kept]], "n_links": links[kept]})

    found = gathered.groupBy("lone", "task", "i", "j").applyInPandas(search, "a long, b long, n_links long").checkpoint()
    classes = connected(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    named = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("component is not null").groupBy("component").agg(F.min(row).alias("least"))
    out = named.join(least, "component", "left").join(links, "node", "left")
    first = F.coalesce(F.col("least") == row, F.lit(True))
    return out.select(F.col("key").alias(key), "text_hash", "n_shingles", F.coalesce("least.key", "key").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), first.alias("first"))
