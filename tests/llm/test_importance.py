"""Importance resampling against a plain computation, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from badgeflow.llm.importance import Features, importance_ranks, resample

WORDS = ["Zug", "bahn", "été", "x1", "OLD", "İx", "rail", "way", "日本"]


def features(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, percent, min_words, longest, buckets):
    found = [(key, *features(text, longest, buckets)) for key, text in docs]
    s = Counter(b for _, _, f in found for b in f)
    t = Counter(b for text in target for b in features(text, longest, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for key, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return {tuple(r) for r in rows}


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(2)
    docs = [(i, rng.choice([" ", "-", "\n", "_"]).join(rng.choices(WORDS, k=rng.randint(0, 30)))) for i in range(300)]
    return docs + [(300, None), (301, ""), (302, "\x00 .,"), (303, docs[3][1]), (304, "rail way " * 20_000)]


@pytest.mark.parametrize(("percent", "longest", "buckets"), [(25, 2, 10_000), (60, 3, 50)])
def test_ranks_equal_a_plain_computation(spark, documents, percent, longest, buckets):
    target = ["rail way rail", "Été x1", None]
    docs = spark.createDataFrame([(k, t, -1, "s") for k, t in documents], "doc_id long, text string, score long, part string").repartition(7)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    ranks = importance_ranks(docs, aim, percent, 5, Features(longest, buckets))
    assert {tuple(r) for r in ranks.collect()} == expected(documents, target, percent, 5, longest, buckets)


def test_resampled_documents_keep_their_columns(spark, documents):
    docs = spark.createDataFrame([(t, k, k * 2) for k, t in documents], "text string, doc_id long, rank long").repartition(3)
    aim = spark.createDataFrame([("rail way",)], "text string")
    drawn = {r.doc_id for r in importance_ranks(docs, aim, 30, 5).where("rank is not null").collect()}
    kept = resample(docs, aim, 30, 5)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == sorted((t, k, k * 2) for k, t in documents if k in drawn)


def test_rows_without_a_key_repeated_rows_and_empty_tables(spark):
    aim = spark.createDataFrame([("rail way",)], "text string")
    docs = spark.createDataFrame([(None, "rail way")] * 40 + [("b", "rail way")] * 10, "doc_id string, text string").repartition(4)
    rows = importance_ranks(docs, aim, 50, 1).collect()
    assert len(rows) == 50 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 26))
    assert importance_ranks(docs.limit(0), aim).collect() == []
    assert resample(docs.limit(0), aim).collect() == []
    assert importance_ranks(docs, aim.limit(0)).count() == 50
