"""The operators applied to the tables of a folder; each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgeflow.llm.clustering import cluster_vectors
from badgeflow.llm.decontamination import find_benchmark_items
from badgeflow.llm.fingerprints import successor_likeness
from badgeflow.llm.html_text import extract_text
from badgeflow.llm.importance import importance_ranks
from badgeflow.llm.jaccard_join import jaccard_classes
from badgeflow.llm.licenses import scan_licences
from badgeflow.llm.mixing import mix
from badgeflow.llm.personal_data import PATTERNS, find_personal_data
from badgeflow.llm.quality import score_quality
from badgeflow.llm.repeated_passages import remove_repeated
from badgeflow.llm.token_counts import token_budget
from badgeflow.llm.toxicity import score_toxicity

#: Tokens that fit into a training sequence.
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict for every document."""
    scored = score_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.drop("text")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licences(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of every document, and how much of it fits into a sequence."""
    return token_budget(_table(spark, folder, "documents"), SEQUENCE_TOKENS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return successor_likeness(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and spans of every document.

    A fifth of the documents, by a checksum of their id, is held out from learning.
    """
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where("toxic is not null").where(~held_out("doc_id")).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted", "spans")


def word_overlap_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard_classes(_table(spark, folder, "documents"), shingle=3, percent=90).drop("text_hash", "first")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    left = remove_repeated(_table(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_hash")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the ranks of the quarter drawn by it."""
    return importance_ranks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster, with its distance from the centroid and the sums of distances."""
    return cluster_vectors(_table(spark, folder, "embeddings")).drop("centroid")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of its places, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "word")
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
