"""Joins on keys that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it has more than one in so many of all rows, so there are fewer hot keys than this.
HOT_SHARE = 1000


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` with more than one ``HOT_SHARE``-th of the rows that have one."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(total), F.col("n") * HOT_SHARE > F.col("total")).select(key)


def join_dimension(rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a ``dimension`` with few rows per ``key``; no task gets all rows of a hot key.

    The hot keys' few rows of the dimension are sent to all tasks, where the rows of
    these keys stay as they are dealt; only the other rows are shuffled. ``how`` is
    ``inner`` or ``left``. ``rows`` is read twice, so store it if it is costly to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    hot = hot_keys(rows, key).withColumn("_hot", F.lit(True))
    marked = rows.join(F.broadcast(hot), key, "left")
    few = F.broadcast(dimension.join(F.broadcast(hot.select(key)), key, "left_semi"))
    of_hot = marked.where("_hot").drop("_hot").join(few, key, how)
    others = marked.where("_hot is null").drop("_hot").join(dimension, key, how)
    return of_hot.unionByName(others)
