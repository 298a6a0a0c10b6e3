"""N-gram Jaccard join of documents by MinHash banding.

A document is the set of its n-grams of words. MinHash values are cut into bands;
documents that agree in a whole band are candidates, and the number of rows and
bands follows from the similarity and the recall wanted. Candidates are verified on
their full n-gram sets. Documents with equal sets are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.groups import candidate_groups, verified_links
from larder.llm.storage import stored

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[9:14] = 32


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different n-grams of ``words`` words.

    A text with fewer words is one n-gram; one without words has none.
    """
    raw = b" " + (text or "").encode("utf-8", "replace") + b" "
    chars = _SPACED[np.frombuffer(raw, dtype=np.uint8)]
    space = chars == 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.full(len(chars), _BASE)
    powers[0] = 1
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(chars * np.multiply.accumulate(powers), out=sums[1:])
    powers[1:] = _INVERSE
    each = _mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(powers)[starts])
    count = max(1, len(each) - words + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(min(words, len(each))):
        total = total * _NEXT + each[i : i + count]
    return np.unique(_mixed(total))


def banding(similarity: float, recall: float, most: int = 150) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows a band that find pairs of that similarity with that recall."""
    best = (max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity))), 1)
    for rows in range(2, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of a non-empty n-gram set."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 1024):
        part = values[start : start + 1024]
        np.minimum(least, (part * factors[:, None] + shifts[:, None]).min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T.astype(np.uint64):
        keys = _mixed(keys * _NEXT + column)
    return keys.view(np.int64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shared n-grams of every pair from two lists of sets."""
    sizes = [len(x) for x in left + right]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, gram, count = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    owner, gram = owner[shared], gram[shared]
    order = np.argsort(gram, kind="stable")
    owner = owner[order]
    gram = np.cumsum(np.diff(gram[order], prepend=-1) != 0) - 1
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        part = slice(*np.searchsorted(gram, [start, start + 4096]))
        held = np.zeros((len(sizes), 4096), dtype=np.float32)
        held[owner[part], gram[part] - start] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def similar(left: list[bytes], right: list[bytes], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets reach a Jaccard similarity."""
    sets = [[np.frombuffer(x, np.uint64) for x in side] for side in (left, right)]
    both = overlaps(*sets)
    union = np.array([len(x) for x in sets[0]])[:, None] + np.array([len(x) for x in sets[1]])[None] - both
    return both / union >= similarity


def near_documents(documents: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """``(doc_id, class_id, n_links, kept)`` for every document id.

    Documents are linked if the Jaccard similarity of their n-gram sets is at least
    ``similarity``; ``n_links`` counts the other documents linked directly, copies
    included. ``class_id`` is the smallest id that links reach and ``kept`` marks it.
    Texts without words have no links. Rows that repeat an id count as one document,
    whose first row by hash stands for all; rows without an id take no part.
    """
    bands, rows = banding(similarity, recall)

    def sign(frames):
        for frame in frames:
            sets = [ngrams(t, words) for t in frame["text"]]
            mixed = [_mixed(s + np.uint64(1)) for s in sets]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "one": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                "two": [int(m.sum(dtype=np.uint64).view(np.int64)) for m in mixed],
                "bands": [band_hashes(s, bands, rows) if len(s) else np.empty(0, np.int64) for s in sets],
            })

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInPandas(sign, "doc_id long, one long, two long, bands array<long>"), "signatures")
    ids = signed.groupBy("doc_id").agg(F.min(F.struct("one", "two")).alias("set")).select("doc_id", "set.*")
    filled = signed.where("size(bands) > 0")
    sets = filled.groupBy("one", "two").agg(F.min("doc_id").alias("node"))
    members = stored(ids.join(sets, ["one", "two"], "left").select("doc_id", F.coalesce("node", "doc_id").alias("node")), "members")
    copies = members.groupBy("node").agg(F.count("*").alias("copies"))
    keys = filled.join(sets.select("one", "two", F.col("node").alias("doc_id")), ["one", "two", "doc_id"])
    groups = stored(candidate_groups(keys.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node"))), "candidates")

    @F.pandas_udf("binary")
    def gram_set(column: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t, words).tobytes() for t in column])

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        return similar(left, right, similarity)

    candidates = (
        texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id").dropDuplicates(["doc_id"])
        .join(copies.withColumnRenamed("node", "doc_id"), "doc_id")
        .select("component", F.col("doc_id").alias("node"), "copies", gram_set("text").alias("payload"))
    )
    links = stored(verified_links(candidates, compare), "similar")
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (
        copies.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(parts, "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("class_id"))
    )
    return members.join(classes, "node").select("doc_id", "class_id", "n_links", (F.col("doc_id") == F.col("class_id")).alias("kept"))
