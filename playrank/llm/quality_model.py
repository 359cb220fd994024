"""Quality classifier from weak labels.

Overlapping heuristics vote on every document: good, poor or no opinion.  Expectation-maximisation
over the counts of all vote patterns estimates how each heuristic votes on good and on poor
documents, and so the probability that a document with a given pattern is good.  These
probabilities then train a hashed linear scorer on byte trigrams, which judges whole texts.

The vote counts cover all documents; their number of patterns is bounded by the heuristics.  The
scorer learns from a bounded sample of at most about ``SAMPLE_DOCS`` different texts, chosen by hash.  Null and
empty texts score 0.  Without any text to learn from, every text scores by an untrained scorer.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from playrank.llm.arrays import text_slices

SAMPLE_DOCS = 4000
BUCKETS = 4096
PLAIN = re.compile(r"(?<!\S)[^\W\d_]+[.,;:?'’]?(?!\S)")

GOOD, POOR, NONE = "g", "p", "-"


def _between(value: float, good: float, poor: float) -> str:
    """Vote on a share that is low in good text."""
    return GOOD if value <= good else POOR if value >= poor else NONE


def votes(text: str | None) -> str:
    """One letter for each heuristic's vote on ``text``."""
    words = (text or "").split()
    if not words:
        return POOR * 8
    n = len(words)
    distinct = len(set(words)) / min(n, 400)
    pairs = len(set(zip(words, words[1:]))) / min(max(n - 1, 1), 4000)
    lines = [x for x in text.split("\n") if x]
    return "".join((
        _between(sum(map(text.count, "#*$%&<>{}=")) / n, 0.01, 0.15),          # symbols
        _between(text.count("!!") / n, 0, 0.05),                              # shouted marks
        _between(text.count("|") / n, 0, 0.1),                                # bars of menus and tables
        _between(1 - len(PLAIN.findall(text)) / n, 0.1, 0.4),  # words that aren't plain
        _between(sum(map(str.isupper, words)) / n, 0.1, 0.3),                 # capitals
        POOR if n >= 20 and distinct < 0.2 else GOOD if distinct > 0.4 else NONE,   # few different words
        POOR if n >= 20 and pairs < 0.5 else GOOD if pairs > 0.8 else NONE,         # repeated pairs of words
        _between(1 - len(set(lines)) / max(len(lines), 1), 0.1, 0.3)))        # repeated lines


def estimate_quality(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a document with each vote pattern is good, by expectation-maximisation.

    Heuristics are taken as independent given the quality.  The start trusts any poor vote, as each
    heuristic knows one kind of poor text only.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}
    weight = np.array([counts[p] for p in patterns], float)
    cast = np.array([[(GOOD, POOR, NONE).index(v) for v in p] for p in patterns])
    good = np.where((cast == 1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log_odds = np.log(((good * weight).sum() + 1) / (((1 - good) * weight).sum() + 1)) * np.ones(len(patterns))
        for j in range(cast.shape[1]):
            rate = [np.bincount(cast[:, j], weight * share, 3) + 1 for share in (good, 1 - good)]
            log_odds += np.log(rate[0] / rate[0].sum())[cast[:, j]] - np.log(rate[1] / rate[1].sum())[cast[:, j]]
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(patterns, good.tolist()))


def trigram_features(data: np.ndarray) -> np.ndarray:
    """Unit vector of the square roots of hashed byte trigram counts, and a constant."""
    x = data.astype(np.uint32)
    hashed = ((x[:-2] * np.uint32(65599) + x[1:-1]) * np.uint32(65599) + x[2:]) * np.uint32(2654435769) >> np.uint32(20)
    counts = np.bincount(hashed, minlength=BUCKETS)
    return np.append(np.sqrt(counts / max(counts.sum(), 1)), 1).astype(np.float32)


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on soft labels."""
    w, speed = np.zeros(features.shape[1], np.float32), np.zeros(features.shape[1], np.float32)
    good = good.astype(np.float32)
    for _ in range(rounds):
        miss = (1 / (1 + np.exp(-np.clip(features @ w, -30, 30))) - good) / len(good)
        speed = 0.9 * speed - 8 * (miss @ features + 1e-6 * w)
        w += speed
    return w


class QualityModel:
    """A fitted scorer with the pattern probabilities that it learned from."""

    def __init__(self, weights: np.ndarray, patterns: dict[str, float]):
        self.weights, self.patterns = weights, patterns

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that each whole text is good."""
        weights = self.weights

        @arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            out = [weights[:0]]
            for data, offsets in text_slices(texts):
                raw = np.array([trigram_features(data[a:b]) @ weights if b - a > 2 else -40.0
                                for a, b in zip(offsets[:-1], offsets[1:])])
                out.append(np.where(np.diff(offsets) > 0, 1 / (1 + np.exp(-np.clip(raw, -30, 30))), 0))
            return pa.array(np.concatenate(out))

        return scores(text)


def vote_pattern(text: Column) -> Column:
    """The heuristics' votes on each text, as one string."""

    @arrow_udf("string")
    def pattern(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py()) for t in texts], pa.string())

    return pattern(text)


def packed_features(text: Column) -> Column:
    """The trigram features of each whole text as bytes; texts under three bytes have none."""

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        packed = []
        for data, offsets in text_slices(texts):
            packed += [(trigram_features(data[a:b]) if b - a > 2 else np.zeros(BUCKETS + 1, np.float32)).tobytes()
                       for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(packed, pa.binary())

    return features(text)


def fit_quality_model(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Estimate the heuristics over all ``docs`` and train the scorer on a sample of them."""
    texts = docs.select(F.col(text_col).alias("text")).where("text <> ''")
    counts = {r.votes: r["count"] for r in texts.select(vote_pattern(F.col("text")).alias("votes")).groupBy("votes").count().collect()}
    patterns = estimate_quality(counts)
    # Every text has the same chance, whatever its place or number of copies, and is drawn once; the
    # limit only guards against a freak draw.
    share = sample_docs / max(sum(counts.values()), sample_docs)
    chosen = F.xxhash64("text") <= F.lit(int((share - 0.5) * 2 ** 64) if share < 1 else 2 ** 63 - 1)
    # The driver gets the sample as vectors of one size, never as texts.
    drawn = texts.where(chosen).distinct().select(F.xxhash64("text").alias("place"), vote_pattern(F.col("text")).alias("votes"),
                                                  packed_features(F.col("text")).alias("features"))
    sample = sorted(drawn.limit(2 * sample_docs).collect(), key=lambda r: r.place)
    features = np.frombuffer(b"".join(r.features for r in sample), np.float32).reshape(-1, BUCKETS + 1)
    return QualityModel(fit_scorer(features, np.array([patterns[r.votes] for r in sample])), patterns)
