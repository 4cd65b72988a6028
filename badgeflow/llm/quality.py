"""Text quality from weak labels: heuristic labellers, their estimated accuracies, a linear scorer.

Seven rules each call a text good or poor, or abstains. Expectation-maximisation over
the counts of all vote patterns estimates how far each rule can be trusted, which
gives every pattern a probability of being good. A linear scorer over hashed word
endings learns from those probabilities and judges each text, also where rules abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, POOR, ABSTAIN = "+", "-", "0"
BUCKETS = 1 << 13
#: Texts from which the scorer is fitted, at most about this many; all texts count for the labellers.
FIT_TEXTS = 5_000

SYMBOLS = b"*#$%&|<>{}[]=~^\\_@+"
#: Function words of the languages in use: English, German, French, Spanish.
COMMON_WORDS = frozenset(
    """the of and to in is that for it with as on be this are by or an from was at
    der die das und ist nicht von zu den mit ein eine auch auf dem sich im
    le la les de des et est une dans que qui pour pas sur au du avec il en
    el los las del y que con por una su para es al se lo""".split()
)
_SENTENCE_END = re.compile(r"[.!?][\"')\]]*(?=\s|$)")
_PLAIN_WORD = re.compile(r"(?<!\S)[\"'(]*\w[\w'’-]*[.,;:?!\"')]{0,3}(?!\S)")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _vote(value: float, good_to: float, poor_from: float) -> str:
    return GOOD if value <= good_to else POOR if value >= poor_from else ABSTAIN


def votes(text: str, words: list[str]) -> str:
    """One character per labeller. Short texts leave those silent that need running text.

    The labellers look at symbols, capitals, repeated neighbours, repeated word pairs,
    function words, sentence lengths and words with odd characters.
    """
    n = len(words)
    if not n:
        return POOR * 7
    data = text.encode("utf-8", "replace")
    symbols = (len(data) - len(data.translate(None, SYMBOLS))) / len(data)
    capitals = (len(data) - len(data.translate(None, _CAPITALS))) / len(data)
    odd = 1 - len(_PLAIN_WORD.findall(text)) / n
    first = _vote(symbols, 0.01, 0.05) + _vote(capitals, 0.1, 0.35)
    if n < 8:
        return first + ABSTAIN * 4 + _vote(odd, 0.05, 0.6)
    repeated = sum(map(eq, words, words[1:])) / n
    pairs = 1 - len(set(zip(words, words[1:]))) / (n - 1)
    common = sum(map(COMMON_WORDS.__contains__, words)) / n
    sentence = n / max(len(_SENTENCE_END.findall(text)), 0.5)
    return "".join((
        first,
        _vote(repeated, 0.02, 0.1),
        _vote(pairs, 0.2, 0.5),
        _vote(-common, -0.05, -0.005) if n >= 30 else ABSTAIN,
        _vote(sentence, 40, 150) if n >= 30 else ABSTAIN,
        _vote(odd, 0.05, 0.3),
    ))


class WordEndings:
    """Hash buckets of the words' last three characters, and one for a word that repeats the one before."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def buckets(self, words: list[str]) -> np.ndarray:
        known = self._known
        ends = [w[-3:] for w in words]
        try:
            found = list(map(known.__getitem__, ends))
        except KeyError:
            for e in {e for e in ends if e not in known}:
                known[e] = 1 + zlib.crc32(e.encode("utf-8", "replace")) % (BUCKETS - 1)
            found = list(map(known.__getitem__, ends))
        return np.array(found + [0] * sum(map(eq, words, words[1:])), np.int32)


def pattern_posteriors(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of a good text for each vote pattern, by expectation-maximisation.

    Starts from the belief that a text is poor if a labeller says so. Each labeller has its
    own accuracy on good and on poor texts, estimated from the counts of all patterns;
    abstaining says nothing.
    """
    if not patterns:
        return {}
    names = list(patterns)
    counts = np.array([patterns[p] for p in names], float)
    votes = np.array([[[v == GOOD, v == POOR] for v in p] for p in names], float)
    good = np.where(votes[:, :, 1].any(1), 0.05, 0.95)
    for _ in range(rounds):
        log = []
        for p in (good, 1 - good):
            weight = counts * p
            seen = np.einsum("i,ijk->jk", weight, votes) + 1
            log.append(np.log(weight.sum() + 1) + np.einsum("ijk,jk->i", votes, np.log(seen / seen.sum(1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(names, good.tolist()))


def fit_linear(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 150, rate: float = 1.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer on shares of hash buckets, by AdaGrad."""
    weights, bias = np.zeros(BUCKETS), 0.0
    sizes = np.array([max(len(r), 1) for r in rows])
    column = np.concatenate(rows) if rows else np.zeros(0, int)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    share = 1 / sizes[row]
    speed, bias_speed = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(rounds if rows else 0):
        score = np.bincount(row, weights[column] * share, len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - targets) / len(rows)
        slope = np.bincount(column, error[row] * share, BUCKETS) + decay * weights
        speed += slope**2
        bias_speed += error.sum() ** 2
        weights -= rate * slope / np.sqrt(speed)
        bias -= rate * 0.1 * error.sum() / np.sqrt(bias_speed)
    return weights, bias


def sample_of(texts: DataFrame, n_texts: int, wanted: int) -> DataFrame:
    """About ``wanted`` of ``n_texts`` rows (text), all different, chosen by comparing a 64-bit hash with a limit."""
    if n_texts <= wanted:
        return texts.distinct()
    return texts.where(F.xxhash64("text") < (wanted << 64) // n_texts - (1 << 63)).distinct()


def score_quality(docs: DataFrame, text: str = "text", fit_texts: int = FIT_TEXTS) -> DataFrame:
    """Adds ``votes``, ``label_probability``, ``quality_score`` (0 to 1) and ``keep`` to all rows.

    All texts count in the labellers' accuracies; the scorer is fitted on about
    ``fit_texts`` of them, chosen by a hash of the text. Null, empty and blank texts score 0
    and aren't kept. Repeated rows are scored alike; columns of these names are replaced.
    """
    spark = docs.sparkSession

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(t, t.split()) for t in (x or "" for x in batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["votes"])

    slim = docs.select(F.col(text).alias("text"))
    counts = {r["votes"]: r["count"] for r in slim.mapInArrow(voted, "votes string").groupBy("votes").count().collect()}
    posterior = pattern_posteriors(counts)

    chosen = sample_of(slim, sum(counts.values()), fit_texts)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = WordEndings()
        for batch in batches:
            words = [(t, t.split()) for t in batch.column(0).to_pylist() if t and t.strip()]
            rows = [endings.buckets(w) for _, w in words]
            yield pa.RecordBatch.from_arrays([pa.array([r.astype(np.int16).tobytes() for r in rows], pa.binary()), pa.array([posterior.get(votes(*w), 0.5) for w in words], pa.float64())], ["buckets", "good"])

    fitted = chosen.mapInArrow(sampled, "buckets binary, good double").toPandas()
    if fitted.empty and sum(counts.values()) > fit_texts:
        raise RuntimeError("the sample to fit the quality scorer on is empty; raise fit_texts")
    fitted = fitted.sort_values(["good", "buckets"])  # the same model whatever order the rows arrive in
    weights, bias = fit_linear([np.frombuffer(b, np.int16).astype(np.int32) for b in fitted["buckets"]], fitted["good"].to_numpy(float))
    model = spark.sparkContext.broadcast((weights, bias, posterior))

    added = {"votes": pa.string(), "label_probability": pa.float64(), "quality_score": pa.float64(), "keep": pa.bool_()}
    kept = [f"`{c}`" for c in docs.columns if c not in added]
    rest = docs.select(*kept)
    at = rest.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, posterior = model.value
        endings = WordEndings()
        for batch in batches:
            out = []
            for t in batch.column(at).to_pylist():
                words = (t or "").split()
                v = votes(t or "", words)
                if words:
                    buckets = endings.buckets(words)
                    score = float(1 / (1 + np.exp(-np.clip(weights[buckets].mean() + bias, -50, 50))))
                else:
                    score = 0.0
                out.append((v, posterior.get(v, 0.5), score, score >= 0.5))
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, k) for c, k in zip(columns, added.values()))], [*batch.schema.names, *added])

    types = {"votes": "string", "label_probability": "double", "quality_score": "double", "keep": "boolean"}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), *(f"{k} {t}" for k, t in types.items())])
    return rest.mapInArrow(scored, schema)
