"""The sample that the quality scorer is fitted on, at any number of documents."""

from __future__ import annotations

import pytest

from badgeflow.llm.quality import sample_of, score_quality


def test_a_sample_of_billions_of_texts_is_not_empty(spark):
    texts = spark.range(20_000_000).selectExpr("cast(id as string) as text")
    # A 500th of a table of ten billion texts: about ten of the 5,000 are in it.
    assert 1 <= sample_of(texts, 10_000_000_000, 5_000).count() <= 40


def test_all_of_few_texts_are_taken_once(spark):
    texts = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "text string")
    assert sample_of(texts, 4, 4).count() == 3


def test_an_empty_sample_is_an_error(spark):
    texts = spark.createDataFrame([(f"Some words of text number {i}.",) for i in range(20)], "text string")
    with pytest.raises(RuntimeError, match="fit_texts"):
        score_quality(texts, fit_texts=0)
