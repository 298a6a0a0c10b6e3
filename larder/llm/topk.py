"""Exact top-k search by integer inner product, pruned a block at a time.

Vectors are dealt to slices and sorted by id; runs of them form blocks that carry
the largest and smallest value of every component. For a query, the sum of the best
products with these extremes bounds every score in the block. Each query takes the
blocks from the highest bound down and stops where the bound is below its k-th best
score. Queries meet every slice in batches, and the slices' answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.vectors import finite, matrix, padded

#: Vectors in a block, in a slice, and queries in a batch.
BLOCK, SLICE, BATCH = 512, 16_384, 1024


def search_slice(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """Best ``k`` rows for each query: positions of the queries, row ids and scores.

    All vectors are integers. Ties go to the smaller id; rows with a query's own id
    take no part for it.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(ids), BLOCK)
    if not len(starts) or not len(query_ids):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    # Products of doubles are exact up to 2**53; larger vectors are multiplied as integers.
    exact = float(np.abs(queries).max()) * float(np.abs(rows).max()) * rows.shape[1] < 2**52
    kind = np.float64 if exact else np.int64
    queries, rows = queries.astype(kind), rows.astype(kind)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    none = -math.inf if exact else np.iinfo(np.int64).min
    floor = np.full(len(queries), none, dtype=kind)
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind))
    for turn in range(len(starts)):
        block_of = turns[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block_of] >= floor)
        if not len(open_):
            break  # bounds only fall from here on
        found = [best]
        for block in np.unique(block_of[open_]):
            asking = open_[block_of[open_] == block]
            part = slice(starts[block], starts[block] + BLOCK)
            scores = queries[asking] @ rows[part].T
            own = query_ids[asking, None] == ids[None, part]
            scores[own] = none
            kth = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(asking), none, kind)
            q, r = np.nonzero((scores >= np.maximum(kth, floor[asking])[:, None]) & ~own)
            found.append((asking[q], ids[part][r], scores[q, r]))
        q, r, s = (np.concatenate(x) for x in zip(*found, strict=True))
        ranked = np.lexsort((r, -s, q))
        q, r, s = q[ranked], r[ranked], s[ranked]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        floor[q[place == k - 1]] = s[place == k - 1]
        best = tuple(x[place < k] for x in (q, r, s))
    return best[0], best[1], best[2].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` highest inner products per query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; shorter arrays
    count as padded with zeros. Rows with a null id or vector take no part; a query
    with fewer than ``k`` other vectors gets them all. Rows that repeat an id are
    vectors of their own: each is found, and each query row gets its own ranks; none
    of them is found for a query of that id.
    """
    rows, width = padded(vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector"), "vector")
    slices = max(1, math.ceil(rows.count() / SLICE))
    asked = rows.where(is_query).withColumn("row", F.monotonically_increasing_id())
    batches = max(1, math.ceil(asked.count() / BATCH))

    def number(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids = asking["vec_id"].to_numpy(np.int64)
        q, r, s = search_slice(ids, matrix(asking["vector"], width, np.int64),
                               held["vec_id"].to_numpy(np.int64), matrix(held["vector"], width, np.int64), k)
        return pd.DataFrame({"query_id": ids[q], "row": asking["row"].to_numpy(np.int64)[q], "vec_id": r, "score": s})

    found = (
        asked.select("*", number(batches, "batch"), every(slices, "slice")).groupBy("batch", "slice")
        .cogroup(rows.select("*", number(slices, "slice"), every(batches, "batch")).groupBy("batch", "slice"))
        .applyInPandas(search, "query_id long, row long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(vector: Column, scale: int = 256) -> Column:
    """Integer components ``floor(scale * x)``; null where the vector is null or not finite."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
