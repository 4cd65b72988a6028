"""A corpus pipeline: from raw documents to a training mix.

Poor texts go, then near copies but for one of each group, then passages that an
earlier document has, then documents that hold benchmark items; what is left is mixed
to target weights. Each stage takes and gives the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeflow.llm.columns import packed, unpacked
from badgeflow.llm.decontamination import find_benchmark_items
from badgeflow.llm.jaccard_join import jaccard_classes
from badgeflow.llm.mixing import mixed_documents
from badgeflow.llm.quality import score_quality
from badgeflow.llm.repeated_passages import remove_repeated
from badgeflow.runtime import scratch_path

#: Bytes from which a passage that stands in an earlier document is removed: some 30 to 50 words.
PASSAGE_BYTES = 200


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id and text are not among ``gone`` (doc_id, text_hash); ids may be null or repeated."""
    gone = gone.select(F.struct("doc_id", "text_hash").alias("gone")).distinct()
    kept = packed(docs, "doc_id", "text").join(gone, F.expr("doc_id <=> gone.doc_id and xxhash64(text) = gone.text_hash"), "left_anti")
    return unpacked(kept, docs.columns, "doc_id", "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return unpacked(score_quality(packed(docs, "text")).where("keep"), docs.columns, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: the one with the least id.

    Documents without an id come last. Of rows with the same id and text one stays.
    """
    classes = jaccard_classes(docs, shingle=5, percent=80).checkpoint()
    kept = _without(docs, classes.where("not first"))
    ids = classes.where("first").agg(F.count("*"), F.countDistinct(F.struct("doc_id", "text_hash"))).first()
    return kept if ids[0] == ids[1] else kept.dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages that an earlier document has; documents of which nothing is left go."""
    left = remove_repeated(docs, depth=PASSAGE_BYTES, as_text=True).where("kept <> ''").dropDuplicates(["doc_id", "text_hash"])
    left = left.select(F.struct("doc_id", "text_hash", "kept").alias("left"))
    slim = packed(docs, "doc_id", "text", "n_chars").withColumn("hash", F.xxhash64("text")).drop("text", "n_chars")
    joined = slim.join(left, F.expr("doc_id <=> left.doc_id and hash = left.text_hash"))
    new = joined.withColumns({"text": F.col("left.kept"), "n_chars": F.length("left.kept").cast("long")})
    return unpacked(new, docs.columns, "doc_id", "text", "n_chars")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold an item of the benchmark table, exact or edited."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources take them."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
