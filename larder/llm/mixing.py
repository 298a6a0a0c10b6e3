"""Mixing of document sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (shares as they are), then normalised. The exponent is bisected
until the mixture meets a target entropy or a limit on how much more often one source
is repeated than another. Weights become token budgets, and budgets whole passes over
a source plus part of one more: its documents are dealt at random to blocks, every pass
permutes them anew, and the last one ends where the budget does. The passes of each
source are spread evenly over the training, so that the weights hold at any point of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored

#: Blocks of a source; a budget is met to about one part in so many of the source.
BLOCKS = 1024
#: Bisection steps answered by one aggregation, and such aggregations.
LEVELS, ROUNDS = 5, 4
#: Steps that a random place in a pass, or in a block, is one of.
PLACES = 1 << 26


def _spread(exponent: float) -> Column:
    """How much more often the most repeated source is used than the least repeated one."""
    passes = F.pow("share", F.lit(exponent - 1))
    return F.max(passes) / F.min(passes)


def _entropy(exponent: float) -> Column:
    """Entropy of the mixture in nats."""
    weight = F.pow("share", F.lit(exponent))
    return F.log(F.sum(weight)) - F.sum(weight * F.log("share")) * exponent / F.sum(weight)


def bisect_exponent(shares: DataFrame, most_repeats: float | None = None, entropy: float | None = None) -> float:
    """Exponent for a table of positive ``share`` values.

    With ``most_repeats`` the smallest exponent whose repetition stays within it; with
    ``entropy`` the largest one whose mixture has at least that entropy (0 if none has).
    Each aggregation evaluates every midpoint that the next bisection steps can reach.
    """
    if (most_repeats is None) == (entropy is None):
        raise ValueError("give either most_repeats or entropy")
    low, high = 0.0, 1.0
    measure = _spread if entropy is None else _entropy
    ends = shares.agg(measure(0.0), measure(1.0)).first()
    if ends[0] is None or (entropy is None and ends[0] <= most_repeats):
        return 0.0
    if entropy is not None and (ends[1] >= entropy or ends[0] < entropy):
        return 1.0 if ends[1] >= entropy else 0.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / 2**LEVELS for i in range(2**LEVELS + 1)]
        values = [None, *shares.agg(*[measure(p) for p in points[1:-1]]).first(), None]
        first, last = 0, 2**LEVELS
        while last - first > 1:
            middle = (first + last) // 2
            # Both measures fall as the exponent grows.
            above = values[middle] > most_repeats if entropy is None else values[middle] >= entropy
            first, last = (middle, last) if above else (first, middle)
        low, high = points[first], points[last]
    return high if entropy is None else low


def _place(seed: int, *of: Column | str) -> Column:
    """Random place from 0 to 1, the same for the same values."""
    return F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(PLACES)) / PLACES


def mixed(documents: DataFrame, most_repeats: float | None = 2.0, entropy: float | None = None,
          total_tokens: float | None = None, seed: int = 0) -> DataFrame:
    """The documents as often as the mixture takes them, with ``epoch``, ``block``, ``weight`` and ``position``.

    ``documents`` has ``doc_id``, ``text`` and ``source``; tokens are words. Without
    ``total_tokens`` the budget is the least that uses every source whole, so that
    each document is there at least once. A null source is a source of its own; a
    source without any word is taken once. Sorting by ``position``, from 0 to about 1,
    gives the training order. Other columns are passed on; ones with these names are
    replaced.
    """
    documents = documents.drop("epoch", "block", "weight", "position")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    blocks = stored(documents.groupBy("source", block.alias("block")).agg(F.sum(tokens).alias("tokens")), "source_blocks")
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    everything = sizes.agg(F.sum("size")).first()[0] or 1
    shares = sizes.where("size > 0").withColumn("share", F.col("size") / everything)
    exponent = bisect_exponent(shares, most_repeats, entropy)
    power = F.pow("share", F.lit(exponent))
    scale, need = shares.agg(F.sum(power), F.max(F.col("size") / power)).first()
    total = total_tokens if total_tokens is not None else (need or 0) * (scale or 1)
    passes = F.col("weight") * total / F.col("size")
    # A budget that falls short of a whole pass by rounding only counts as that pass.
    plan = shares.withColumn("weight", power / F.lit(scale)).select(
        F.col("source").alias("of"), "weight", passes.alias("passes"), F.floor(passes + 1e-9).alias("whole"),
        (F.greatest(passes - F.floor(passes + 1e-9), F.lit(0.0)) * F.col("size")).alias("left"))
    planned = blocks.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "block", "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), F.coalesce("passes", F.lit(1.0)).alias("passes"),
        F.coalesce("whole", F.lit(1)).alias("whole"), F.coalesce("left", F.lit(0.0)).alias("left"))
    in_turn = Window.partitionBy("source").orderBy(_place(seed, "whole", "source", "block"), "block")
    joins_last = (F.col("left") > 0) & (F.sum("tokens").over(in_turn) <= F.col("left"))
    name = "_mix"
    while name in documents.columns:
        name += "_"
    cuts = planned.select(F.struct("source", "block", "weight", "passes", (F.col("whole") - F.when(joins_last, 0).otherwise(1)).alias("last")).alias(name))
    rows = documents.withColumn("block", block).join(
        cuts, F.col("source").eqNullSafe(F.col(f"{name}.source")) & (F.col("block") == F.col(f"{name}.block")))
    taken = rows.where(F.col(f"{name}.last") >= 0).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}.last"))))
    place = _place(seed, "epoch", "source", "block") + _place(seed, "epoch", "doc_id") / PLACES
    return taken.select(*documents.columns, "epoch", "block", F.col(f"{name}.weight").alias("weight"),
                        ((F.col("epoch") + place) / F.col(f"{name}.passes")).alias("position"))
