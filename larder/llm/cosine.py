"""Near-duplicate vectors by cosine, compared in tiles of PCA-ordered dimensions.

Equal vectors are compared once. Unit vectors are rotated to the principal axes, so
that the leading dimensions carry most of every product. A pair of tiles first sums
the leading products; the product of the remaining (suffix) norms bounds the rest,
and a pair whose bound is below the threshold is dropped before more dimensions are
read. Tiles return link counts and their own connected groups, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.groups import LINKS, tile_links
from larder.llm.storage import stored
from larder.llm.vectors import finite, matrix, padded

#: Vectors in a tile, rows compared at once, dimensions summed per step.
TILE, ROWS, STEP = 4096, 512, 16
#: Rounding allowance of the rotated products; closer pairs are decided on the given vectors.
SLACK = 1e-11


def linked(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float):
    """Yield ``(first row, links)`` for blocks of ``left`` against ``right``, as boolean matrices."""
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    a, b = left / norms[0][:, None] @ axes, right / norms[1][:, None] @ axes
    width = a.shape[1]
    cuts = [*range(0, width, STEP), width]
    rest = [[np.sqrt((x[:, cut:] ** 2).sum(axis=1)) for cut in cuts] for x in (a, b)]
    for start in range(0, len(a), ROWS):
        rows = slice(start, start + ROWS)
        out = np.zeros((len(a[rows]), len(b)), dtype=bool)
        sums = a[rows, : cuts[1]] @ b[:, : cuts[1]].T
        i, j = np.nonzero(sums + np.outer(rest[0][1][rows], rest[1][1]) >= threshold - SLACK)
        if len(i) > 0.05 * out.size:
            sums = a[rows] @ b.T
            i, j = np.nonzero(sums >= threshold - SLACK)
            value = sums[i, j]
        else:
            value = sums[i, j]
            for n in range(1, len(cuts) - 1):
                part = slice(cuts[n], cuts[n + 1])
                value = value + np.einsum("ij,ij->i", a[start + i, part], b[j, part])
                keep = value + rest[0][n + 1][start + i] * rest[1][n + 1][j] >= threshold - SLACK
                i, j, value = i[keep], j[keep], value[keep]
        close = np.abs(value - threshold) < SLACK
        if close.any():
            x, y = start + i[close], j[close]
            value[close] = np.einsum("ij,ij->i", left[x], right[y]) / (norms[0][x] * norms[1][y])
        out[i[value >= threshold], j[value >= threshold]] = True
        yield start, out


def _principal_axes(rows: DataFrame, width: int) -> np.ndarray:
    """Axes of the unit vectors by falling second moment, from sums over all rows."""

    def moments(frames):
        total = np.zeros((width, width))
        for frame in frames:
            x = matrix(frame["vector"], width)
            x /= np.linalg.norm(x, axis=1)[:, None]
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    sums = rows.select("vector").mapInPandas(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    total = np.zeros((width, width))
    for row in sums.collect():
        total[row.i, row.j] = row.value
    return np.linalg.eigh((total + total.T) / 2)[1][:, ::-1].copy()


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``vector``. Two vectors are linked if their cosine
    in double precision is at least ``threshold``. Vectors that are null, empty, zero
    or not finite have no links and form a component of their own; shorter vectors
    count as padded with zeros. Rows that repeat an id are vectors of their own.
    """
    rows = vectors.select("vec_id", "vector")
    takes_part = F.coalesce(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    good = rows.where(takes_part)
    good, width = padded(good.withColumn("vector", F.col("vector").cast("array<double>")), "vector")
    good = stored(good, "vectors")
    classes = stored(good.groupBy("vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                     .withColumn("class", F.xxhash64("vector")), "vector_classes")
    axes = _principal_axes(classes, width)
    tiles = max(1, math.ceil(classes.count() / TILE))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sides = [group[group["tile"] == t] for t in key[:2]]
        ids = [s["class"].to_numpy(np.int64) for s in sides]
        copies = [s["copies"].to_numpy(np.int64) for s in sides]
        left, right = (matrix(s["vector"], width) for s in sides)
        return tile_links(ids, copies, key[0] == key[1], linked(left, right, axes, threshold))

    tile = F.pmod(F.xxhash64("class"), F.lit(tiles)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    found = stored(
        classes.withColumn("tile", tile).withColumn("other", other)
        .groupBy(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .applyInPandas(compare, LINKS),
        "vector_links",
    )
    parts = stored(connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class"),
                   "vector_parts")
    least = parts.join(classes, "class").groupBy("component").agg(F.min("least").alias("component_id"))
    result = (
        classes.join(found.groupBy(F.col("node").alias("class")).agg(F.sum("links").alias("links")), "class", "left")
        .join(parts.join(least, "component"), "class", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "least").alias("component_id"))
    )
    of_good = good.join(result, "vector").select("vec_id", "n_links", "component_id")
    rest = rows.where(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return of_good.union(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
