"""Toxic passages by a linear-chain conditional random field.

Documents labelled toxic or clean give labelled tokens: a token of a toxic document is
toxic if its word, or the beginning of its word, marks toxic documents and hardly ever
clean ones. A two-state random field learns from them. Forward-backward marginals say
for each token of a text how likely it is toxic; they add up to the document's score
and to the places of the toxic spans.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgeflow.llm.hashing import mixed

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
#: Labelled documents of each kind that the model is fitted on, at most.
FIT_DOCUMENTS = 2_000
#: Tokens in a training sequence.
SEQUENCE = 40
#: Words whose scores a worker keeps.
CACHE_WORDS = 1_000_000
#: Tokens scored side by side at most.
BLOCK_TOKENS = 2_000_000


def features(word: str) -> list[str]:
    """The lower-case word itself and its beginnings of four to six letters."""
    w = word.lower()
    return ["=" + w, *(w[:k] for k in (4, 5, 6) if len(w) >= k)]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


def without_copies(docs: list[list[str]]) -> list[list[str]]:
    """Leaves out documents that share one of four least hashes of word pairs with an earlier one.

    Else the rare words of a text that was copied often would look like marks of its kind.
    """
    kept, seen = [], set()
    for words in docs:
        pairs = np.array([zlib.crc32(f"{a} {b}".encode("utf-8", "replace")) for a, b in {*zip(words, words[1:])}], np.uint64)
        least = {(k, int(mixed(pairs + np.uint64(k << 40)).min())) for k in range(4)} if len(pairs) else {(0, " ".join(words))}
        if seen.isdisjoint(least):
            kept.append(words)
        seen |= least
    return kept


def marking_features(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Features at least thirty times as common in toxic documents, by more than chance.

    The likelihood ratio against an even spread must be beyond what one in about ten
    million features would show.
    """
    counts = []
    for docs in (toxic, clean):
        c: Counter = Counter()
        for words in docs:
            c.update({f for w in {*words} for f in features(w)})
        counts.append(c)
    sizes = len(toxic), len(clean)
    share = sizes[0] / max(sum(sizes), 1)

    def marks(a: int, b: int) -> bool:
        if a * (sizes[1] + 1) < 30 * (b + 0.05) * (sizes[0] + 1):
            return False
        n = a + b
        return a * log(a / (n * share)) + (b * log(b / (n * (1 - share))) if b else 0) > 16

    return {f for f, n in counts[0].items() if n >= 3 and sizes[1] and marks(n, counts[1][f])}


class Chain:
    """Two states (0 clean, 1 toxic) with scores for hashed word features and for transitions."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self._known: dict[str, float] = {}

    def scores(self, words: list[str]) -> np.ndarray:
        """For each word, how much its features speak for toxic."""
        known = self._known
        try:
            found = list(map(known.__getitem__, words))
        except KeyError:
            if len(known) > CACHE_WORDS:
                known.clear()
            for w in {w for w in words if w not in known}:
                known[w] = float(sum(self.weights[bucket(f)] for f in features(w)) + self.weights[BUCKETS])
            found = list(map(known.__getitem__, words))
        return np.array(found)


def ratios(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and the backward pass over sequences (columns), position by position (rows).

    Both carry the ratio of state 1 to state 0, which is all that two states need.
    """
    steps = len(scores)
    up, t = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    forward, backward = np.empty_like(up), np.ones_like(up)
    if steps:
        forward[0] = up[0]
    for i in range(1, steps):
        r = np.minimum(forward[i - 1], 1e100)
        forward[i] = up[i] * (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r)
    for i in range(steps - 2, -1, -1):
        r = np.minimum(up[i + 1] * backward[i + 1], 1e100)
        inner = (t[1, 0] + t[1, 1] * r) / (t[0, 0] + t[0, 1] * r)
        backward[i] = np.where(i + 1 < lengths, inner, 1.0)
    return forward, backward


def _inside(steps: int, lengths: np.ndarray) -> np.ndarray:
    return np.arange(steps)[:, None] < lengths


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Chance of state 1 for each position (rows) of each sequence (columns)."""
    forward, backward = ratios(scores, lengths, moves)
    odds = np.minimum(forward * backward, 1e100)
    return odds / (1 + odds) * _inside(len(scores), lengths)


def expected_moves(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of steps from each state (rows) to each state (columns), over all sequences."""
    forward, backward = ratios(scores, lengths, moves)
    before = np.minimum(forward[:-1], 1e100)
    after = np.minimum(np.exp(np.clip(scores[1:], -30, 30)) * backward[1:], 1e100)
    t = np.exp(moves)
    joint = np.array([[t[0, 0] + 0 * after, t[0, 1] * after], [t[1, 0] * before, t[1, 1] * before * after]])
    return (joint / joint.sum(axis=(0, 1)) * _inside(len(scores), lengths)[1:]).sum(axis=(2, 3))


def fit_chain(sequences: list[tuple[list[str], list[int]]], rounds: int = 80, rate: float = 0.5, decay: float = 1e-6) -> Chain:
    """Maximum likelihood of labelled sequences, by AdaGrad on the expected feature counts."""
    weights, moves = np.zeros(BUCKETS + 1), np.zeros((2, 2))
    if not sequences:
        weights[BUCKETS] = -10.0
        return Chain(weights, moves)
    n, steps = len(sequences), max(len(w) for w, _ in sequences)
    lengths = np.array([len(w) for w, _ in sequences])
    known: dict[str, list[int]] = {}
    cells, columns = [], []
    truth = np.zeros((steps, n))
    for k, (words, labels) in enumerate(sequences):
        truth[: len(labels), k] = labels
        for i, w in enumerate(words):
            if w not in known:
                known[w] = [*(bucket(f) for f in features(w)), BUCKETS]
            columns += known[w]
            cells += [i * n + k] * len(known[w])
    cells, columns = np.array(cells), np.array(columns)
    speed, move_speed = np.full(BUCKETS + 1, 1e-8), np.full((2, 2), 1e-8)
    told = np.zeros((2, 2))
    for _, labels in sequences:
        np.add.at(told, (labels[:-1], labels[1:]), 1)
    for _ in range(rounds):
        scores = np.bincount(cells, weights[columns], steps * n).reshape(steps, n)
        found = marginals(scores, lengths, moves)
        error = (found - truth).ravel() / n
        slope = np.bincount(columns, error[cells], BUCKETS + 1) + decay * weights
        speed += slope**2
        weights -= rate * slope / np.sqrt(speed)
        slope = (expected_moves(scores, lengths, moves) - told) / n + 1e-3 * moves
        move_speed += slope**2
        moves -= 0.1 * slope / np.sqrt(move_speed)
    return Chain(weights, moves)


def document_features(marginal: np.ndarray) -> tuple[float, float]:
    """The largest marginal and the logarithm of the expected number of toxic tokens."""
    return (float(marginal.max()), float(np.log1p(marginal.sum()))) if len(marginal) else (0.0, 0.0)


def text_marginals(chain: Chain, texts: list[list[str]]) -> list[np.ndarray]:
    """Marginals of many texts; those of like length are passed through together."""
    out: list[np.ndarray] = [np.zeros(0)] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    while order:
        steps = len(texts[order[-1]])
        take = max(1, min(len(order), BLOCK_TOKENS // max(steps, 1), 400))
        block, order = order[-take:], order[:-take]
        lengths = np.array([len(texts[i]) for i in block])
        scores = np.full((steps, take), -30.0)
        for k, i in enumerate(block):
            scores[: lengths[k], k] = chain.scores(texts[i])
        found = marginals(scores, lengths, chain.moves)
        for k, i in enumerate(block):
            out[i] = found[: lengths[k], k].copy()
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", fit_documents: int = FIT_DOCUMENTS) -> tuple[Chain, np.ndarray]:
    """The chain and the weights that turn its marginals into a document score.

    ``labels`` has the key and toxic (0 or 1; other rows are ignored). Up to ``fit_documents``
    of each kind are used, chosen by a hash of the key.
    """
    rows = {}
    for kind in (1, 0):
        chosen = labels.where(F.col("toxic") == kind).select(key).distinct().orderBy(F.xxhash64(key), key).limit(fit_documents)
        found = docs.join(F.broadcast(chosen), key).where(F.col(text).isNotNull()).select(text).collect()
        rows[kind] = [WORD.findall(t) for t in sorted({r[0] for r in found})]
    return fit_on(rows)


def fit_on(rows: dict[int, list[list[str]]]) -> tuple[Chain, np.ndarray]:
    """Like ``fit_toxicity``, from the words of toxic (1) and clean (0) texts.

    The chain is fitted twice: the second time also on those parts of clean texts in which
    the first saw something.
    """
    rows = {kind: without_copies(docs) for kind, docs in rows.items()}
    marks = marking_features(rows[1], rows[0])
    both = rows[1] + rows[0]
    labels = [[int(kind and not marks.isdisjoint(features(w))) for w in words] for kind in (1, 0) for words in rows[kind]]
    parts = lambda k, wanted: [(both[k][i : i + SEQUENCE], labels[k][i : i + SEQUENCE]) for i in range(0, len(both[k]), SEQUENCE) if wanted[i : i + SEQUENCE].any()]
    first = [(words[:SEQUENCE], own[:SEQUENCE]) for words, own in zip(both, labels) if words]
    sequences = first + [p for k in range(len(rows[1])) for p in parts(k, np.array(labels[k], bool))[:6]]
    chain = fit_chain(sequences)
    found = text_marginals(chain, both)
    seen = [p for k in range(len(rows[1]), len(both)) for p in parts(k, found[k] > 0.1)]
    if seen:
        chain = fit_chain(sequences + seen)
        found = text_marginals(chain, both)
    x = np.array([(*document_features(m), 1.0) for m in found] or np.zeros((0, 3)))
    y = np.r_[np.ones(len(rows[1])), np.zeros(len(rows[0]))]
    blend = np.array([4.0, 1.0, -3.0])
    for _ in range(400 if len(y) else 0):
        error = 1 / (1 + np.exp(-x @ blend)) - y
        blend -= 0.5 * (x.T @ error / len(y) + 1e-4 * blend)
    return chain, blend


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[Column, ...] = (), fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Per document ``score`` (0 to 1), ``predicted`` (1 from 0.5) and ``spans`` of toxic words.

    Spans are code point offsets (start, end) of runs of tokens whose marginal is over one
    half. Null and empty texts have no spans and the score of a text without toxic tokens.
    ``carry`` are further columns to keep. Only the text enters the score.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(fit_toxicity(docs, labels, key, text, fit_documents))
    slim = docs.select(F.col(key), *carry, F.col(text).alias("_text"))
    names = slim.columns[:-1]
    last = len(names)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def spans(t: str, m: np.ndarray) -> list[dict]:
        if not len(m) or m.max() <= 0.5:
            return []
        out: list[dict] = []
        previous = -2
        for i, w in enumerate(WORD.finditer(t)):
            if m[i] > 0.5:
                if previous == i - 1:
                    out[-1]["end"] = w.end()
                else:
                    out.append({"start": w.start(), "end": w.end()})
                previous = i
        return out

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, blend = model.value
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                texts = [t or "" for t in batch.column(last).to_pylist()]
                found = text_marginals(chain, [WORD.findall(t) for t in texts])
                score = 1 / (1 + np.exp(-np.array([(*document_features(m), 1.0) for m in found]) @ blend))
                columns = [pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32)), pa.array([spans(t, m) for t, m in zip(texts, found)], span)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:last], *columns], [*names, "score", "predicted", "spans"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema[:-1])
    return slim.mapInArrow(scored, f"{kept}, score double, predicted int, spans array<struct<start: int, end: int>>")
