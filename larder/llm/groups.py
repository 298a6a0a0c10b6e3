"""Verification of candidate pairs in groups, without listing the pairs.

Rows that share a key are candidates. Instead of pairs, each row is tied to the
smallest row of its key, and the connected candidates form a group. All pairs inside
a group are then compared in tiles of bounded size: a small group whole, a large one
as pairs of tiles spread over many tasks. Only link counts and connected parts leave
a task, so results stay linear in the rows whatever the size of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.storage import stored

#: Rows of a group in one tile, and rows of small groups handled by one call.
TILE, BATCH = 512, 2048

LINKS = "node long, root long, links long"


def tile_links(ids: list[np.ndarray], copies: list[np.ndarray], same: bool,
               blocks: Iterable[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Per linked node of two tiles: a smallest connected node and the linked copies.

    ``blocks`` gives the first row of the left tile and a matrix that says which rows
    from there on are linked with which of the right one. If both tiles are the
    ``same``, the matrix holds each pair twice and a node's link with itself is ignored.
    """
    nodes = ids[0] if same else np.concatenate(ids)
    offset = 0 if same else len(ids[0])
    links, root = np.zeros(len(nodes), np.int64), nodes.copy()
    for start, found in blocks:
        if same:
            found[np.arange(len(found)), start + np.arange(len(found))] = False
        links[start : start + len(found)] += found @ copies[1]
        if not same:
            links[offset:] += copies[0][start : start + len(found)] @ found
        for row in np.flatnonzero(found.any(axis=1)):
            roots = np.unique(np.append(root[offset + np.flatnonzero(found[row])], root[start + row]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    some = links > 0
    return pd.DataFrame({"node": nodes[some], "root": root[some], "links": links[some]})


def candidate_groups(keys: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes that share a key with another; ``keys`` has ``key`` and ``node``."""
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return connected_components(
        keys.join(shared, "key").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    )


def verified_links(members: DataFrame, compare: Callable[[list, list], np.ndarray]) -> DataFrame:
    """Links inside groups, as ``node``, ``root`` and ``links`` from every tile.

    ``members`` has ``component``, ``node``, ``copies`` and ``payload``; ``compare``
    takes the payloads of two tiles and says which pairs are linked.
    """
    sizes = stored(members.groupBy("component").agg(F.count("*").alias("size")), "group_sizes")
    batches = max(1, math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / BATCH))
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    small = tiles == 1
    dealt = (
        members.join(sizes, "component")
        .withColumn("batch", F.when(small, F.pmod(F.xxhash64("component"), F.lit(batches))).otherwise(F.col("component")))
        .withColumn("tile", F.pmod(F.xxhash64("node"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("component", "node", "copies", "payload", "batch", "tile", small.alias("small"),
                F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )

    def check(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("component", sort=False):
            low, high = key[2:]
            sides = [group[group["tile"] == t] for t in (low, high)]
            ids = [s["node"].to_numpy(np.int64) for s in sides]
            copies = [s["copies"].to_numpy(np.int64) for s in sides]
            payloads = [s["payload"].tolist() for s in sides]
            if len(ids[0]) and len(ids[1]):
                out.append(tile_links(ids, copies, low == high, [(0, compare(*payloads))]))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "root": [], "links": []}, dtype=np.int64)

    return dealt.groupBy("small", "batch", "low", "high").applyInPandas(check, LINKS)
