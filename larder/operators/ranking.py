"""Top-1 and top-n per group.

``favorite`` is an aggregation, not a window: the winner per key is the
minimum of ``(-weight, choice)``, which Spark computes with partial
aggregation on the map side, so a very large group never has to be sorted or
held in one task. ``top_n`` uses ``row_number`` over already aggregated rows,
which Spark plans as a ``WindowGroupLimit`` that trims each group early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def favorite(
    df: DataFrame,
    key: str,
    choice: str,
    weight: Column | None = None,
    choice_alias: str | None = None,
    weight_alias: str = "weight",
    keep_unnamed: bool = False,
) -> DataFrame:
    """Per ``key``, the ``choice`` with the largest total ``weight``.

    ``weight`` defaults to one per row. Ties go to the smallest choice in
    binary order; null keys are ignored. Null choices are ignored too, unless
    ``keep_unnamed``: then a key with no other choice gets a row with null.
    """
    w = weight if weight is not None else F.lit(1)
    totals = (
        df.filter(F.col(key).isNotNull() & (F.col(choice).isNotNull() | F.lit(keep_unnamed)))
        .groupBy(key, choice)
        .agg(F.sum(w).cast("long").alias("__w"))
    )
    best = totals.groupBy(key).agg(
        F.min(F.struct(F.col(choice).isNull().alias("unnamed"), (-F.col("__w")).alias("neg"), F.col(choice).alias("c"))).alias("__best")
    )
    return best.select(
        key,
        F.col("__best.c").alias(choice_alias or choice),
        (-F.col("__best.neg")).alias(weight_alias),
    )


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their rank 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
