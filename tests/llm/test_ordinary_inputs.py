"""Every operator and pipeline stage on empty tables, text ids and tables with columns of any name.

Texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from badgeflow.llm.decontamination import find_benchmark_items
from badgeflow.llm.fingerprints import successor_likeness
from badgeflow.llm.hashing import range_of, range_starts
from badgeflow.llm.jaccard_join import jaccard_classes
from badgeflow.llm.licenses import scan_licences
from badgeflow.llm.mixing import mix, mixed_documents
from badgeflow.llm.quality import score_quality
from badgeflow.llm.repeated_passages import remove_repeated
from badgeflow.llm.token_counts import token_budget
from badgeflow.llm.toxicity import score_toxicity
from test_corpus_operators import SCHEMA, sentence

#: Names that operators use for columns of their own.
CLASHING = ["_id", "_hash", "size", "keep", "p_source", "target", "taken", "key", "part", "text_hash", "left", "gone", "own", "plan", "votes", "spans", "score", "kept", "id"]


def benchmark(docs):
    return docs.sparkSession.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")


def labels(docs):
    return docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 2).cast("int").alias("toxic"))


OPERATORS = {
    "quality": score_quality,
    "licences": scan_licences,
    "tokens": lambda docs: token_budget(docs, 100),
    "fingerprints": successor_likeness,
    "leaks": lambda docs: find_benchmark_items(docs, benchmark(docs)),
    "repeated": remove_repeated,
    "jaccard": lambda docs: jaccard_classes(docs, 3, 90),
    "mix": mix,
    "mixed": mixed_documents,
    "toxicity": lambda docs: score_toxicity(docs, labels(docs)),
}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    data = [(i, sentence(rng, rng.randint(5, 60)) + ".", "en", f"s{i % 3}", 9) for i in range(60)] + [(60, None, None, None, 0), (61, "", "en", "s1", 0)]
    return spark.createDataFrame(data, SCHEMA).repartition(4)


def comparable(df, columns):
    return sorted(repr([x if not isinstance(x, str) else x.removeprefix("id") for x in r]) for r in df.select(*columns).collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_on_empty_tables_text_ids_and_clashing_columns(spark, documents, name):
    operator = OPERATORS[name]
    assert operator(documents.limit(0)).collect() == []
    plain = operator(documents)
    result = [c for c in plain.columns if c not in ("lang", "n_chars")]
    crowded = operator(documents.select("*", *(F.lit("own value").alias(c) for c in CLASHING)))
    assert comparable(crowded, result) == comparable(plain, result)
    # Ids of one length, so that they sort as the numbers do.
    named = operator(documents.withColumn("doc_id", F.concat(F.lit("id"), F.lpad(F.col("doc_id").cast("string"), 3, "0"))))
    # Which documents the mix repeats depends on their ids.
    assert name == "mixed" or named.count() == plain.count()


def test_stages_and_the_whole_pipeline_keep_other_columns(spark, documents, scratch):
    crowded = documents.select("*", *(F.lit(c).alias(c) for c in CLASHING))
    crowded.write.parquet(os.path.join(scratch, "documents.parquet"))
    benchmark(documents).write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, crowded.limit(0), scratch).collect() == []
        found = stage(spark, crowded, scratch)
        assert found.columns == crowded.columns
        assert all(r[c] == c for r in found.collect() for c in CLASHING)
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == crowded.columns and result.count() > 0


@pytest.mark.parametrize("keys", [list(range(-50, 5_000)), [f"doc-{i:06d}" for i in range(3_000)], [1.5], ["é", "z", "日本"]])
def test_ranges_are_even_and_in_order(spark, keys):
    table = spark.createDataFrame([(k,) for k in keys] + [(None,)], f"key {'string' if isinstance(keys[0], str) else 'double' if keys[0] == 1.5 else 'long'}")
    starts = range_starts(table, "key", 40)
    found = {r.key: r.part for r in table.select("key", range_of("key", starts).alias("part")).collect()}
    parts = [found[k] for k in sorted(keys)]
    assert parts == sorted(parts) and parts[0] == 0 and found[None] == parts[-1] == len(starts) - 1
    assert max(parts.count(p) for p in set(parts)) <= max(3 * len(keys) / 40, 1)
