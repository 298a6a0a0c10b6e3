"""Connected components of a link table, by alternating star contractions.

Every round replaces the links of a node by links to its smallest neighbour, first
for the larger neighbours and then for the smaller ones, until the links form
stars around the smallest node of each component. Rounds are joins and minima, so
the minimum of a node with very many links is combined before it is shuffled. No
component is ever gathered in one task, but the links of one node may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``).

    The component is the smallest node that the links reach. Repeated links, links
    in both directions and links of a node with itself are harmless; links with a
    null end are ignored. A node without any link to another does not appear.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and a <> b")
        .distinct(),
        "links",
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct()
        )
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (
            large.join(least, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("root").alias("lo")),
                                      F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e"))
            .select("e.*").where("hi <> lo").distinct()
        )
        edges = stored(small, "links")
        now = _state(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum: equal after a round that changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
