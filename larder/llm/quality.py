"""Quality classifier: learned subword embeddings averaged over a document.

A document becomes the hashed ids of its words, of its word pairs and of the
character 3- and 4-grams inside its words. Each id has a learned vector; their mean goes through a softmax
over the two classes. Vectors and output weights are learned by stochastic gradient
descent on a bounded sample of labelled documents, and every whole text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of hashed ids, a power of two up to 2**16.
BUCKETS = 1 << 16
#: Neutral ids that every text has besides its own, so that a short text leans to the prior.
NEUTRAL = 30
#: Labelled documents used for training at most.
SAMPLE_DOCUMENTS = 4000

_BASE = np.uint32(0x01000193)
_INVERSE = np.uint32(pow(0x01000193, -1, 1 << 32))
_MIX = np.uint32(0x9E3779B1)
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32


def _powers(base: np.uint32, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint32)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint32)


def feature_ids(text: str | None) -> np.ndarray:
    """Hashed ids of a text's words, word pairs and character 3- and 4-grams, repeats kept.

    A pair is hashed as the difference of its words, so a word that follows itself
    has the same id whatever the word. The character grams include one white space at either side of a word, never one in the
    middle. A null or blank text has none.
    """
    raw = b" " + (text or "").encode("utf-8", "replace") + b" "
    chars = _SPACED[np.frombuffer(raw, dtype=np.uint8)]
    space = chars == 32
    codes = chars.astype(np.uint32)
    inner = ~space[1:-1]
    if not inner.any():
        return np.empty(0, dtype=np.uint16)
    three = (codes[:-2] * _BASE + codes[1:-1]) * _BASE + codes[2:]
    four = three[:-1] * _BASE + codes[3:]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(codes) + 1, dtype=np.uint32)
    np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint32, out=sums[1:])
    words = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes))[starts] + np.uint32(7)
    pairs = words[1:] - words[:-1]
    hashed = np.concatenate([words, pairs, three[inner] + np.uint32(3), four[inner[:-1] & inner[1:]] + np.uint32(4)])
    hashed ^= hashed >> np.uint32(15)
    return ((hashed * _MIX) >> np.uint32(16)).astype(np.uint16)


@dataclass(frozen=True)
class QualityModel:
    """``weights``: the class difference that each id adds to the mean; ``bias``: that of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of the good class, 0 to 1."""
        ids = feature_ids(text)
        margin = self.bias + (float(self.weights[ids].sum(dtype=np.float64)) / (len(ids) + NEUTRAL))
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], dims: int = 16, epochs: int = 12,
        rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn from ``(distinct ids, their counts, label)``, one document a step.

    Without samples of both classes every text gets the share of good labels
    (one half without any sample).
    """
    labels = [label for _, _, label in samples]
    good = (sum(labels) + 0.5) / (len(labels) + 1)
    prior = float(np.log(good / (1 - good)))
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), prior)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    output = np.zeros((dims, 2), dtype=np.float32)
    bias = np.array([0.0, prior], dtype=np.float32)
    shares = [(counts / (counts.sum() + NEUTRAL)).astype(np.float32) for _, counts, _ in samples]
    steps, step = epochs * len(samples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            ids, share, label = samples[i][0], shares[i], labels[i]
            now = rate * (1 - step / steps)
            step += 1
            if not len(ids):
                continue
            rows = vectors[ids]
            mean = share @ rows
            odds = mean @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= now * np.outer(mean, error)
            bias -= 0.1 * now * error
            # the mean's gradient, shared out by weight; scaled so that rare ids learn as fast as in short texts
            vectors[ids] = rows - (now * len(ids)) * np.outer(share, back).clip(-1e-2, 1e-2)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from the texts of up to ``sample_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels and
    documents labelled both ways are left out; the sample is the first by a hash
    of the id, so it does not depend on how the tables are stored.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"), F.max("quality").alias("other"))
        .where("label = other").drop("other")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    )

    def encode(frames):
        for frame in frames:
            rows = [np.unique(feature_ids(text), return_counts=True) for text in frame["text"]]
            yield pd.DataFrame({"label": frame["label"],
                                "ids": [ids.astype(np.uint16).tobytes() for ids, _ in rows],
                                "counts": [counts.astype(np.uint32).tobytes() for _, counts in rows]})

    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", "label").mapInPandas(encode, "label int, ids binary, counts binary").collect()
    )
    samples = [(np.frombuffer(r.ids, np.uint16), np.frombuffer(r.counts, np.uint32), r.label) for r in rows]
    samples.sort(key=lambda s: (s[2], len(s[0]), s[0].tobytes()))
    return fit(samples)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score column of whole texts; null and empty texts get the model's prior."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
