"""Change data on DataFrames: upserts, snapshot diffs and change-log application.

All operators are joins and aggregations on the key columns, so they scale
with a shuffle on the key and never gather a table on the driver. "Latest per
key" is an aggregation (``max`` of a struct led by the ordering columns), not a
window, so a key with very many changes is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The incoming extract holds a key more than once."""


def repeated_keys(df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Non-null keys (within ``scope``) that occur more than once."""
    cols = [*scope, *keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.filter(not_null).groupBy(*cols).count().filter(F.col("count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> None:
    """Raise :class:`DuplicateKeyError` when a key repeats; reads one row at most."""
    sample = repeated_keys(df, keys, scope).limit(1).collect()
    if sample:
        raise DuplicateKeyError(f"key {list(keys)} repeated in the extract, for example {sample[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take every source column; new keys are inserted; nothing is deleted.

    Keys compare exactly and a null key never matches, so target rows with a
    null key are kept and source rows with a null key are added.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return source.unionByName(kept.select(*source.columns))


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    change_col: str = "change",
) -> DataFrame:
    """One insert, update or delete row per changed key.

    Values come from the new extract, from the old one for deletes. Compared
    columns treat null as equal to null; text compares exactly.
    """
    o = old.select(*keys, F.struct(*compared).alias("__old"), F.lit(True).alias("__in_old"))
    n = new.select(*keys, F.struct(*compared).alias("__new"), F.lit(True).alias("__in_new"))
    joined = o.join(n, list(keys), "full_outer")
    change = (
        F.when(F.col("__in_old").isNull(), F.lit("insert"))
        .when(F.col("__in_new").isNull(), F.lit("delete"))
        .when(~F.col("__old").eqNullSafe(F.col("__new")), F.lit("update"))
    )
    values = [
        F.when(F.col("__in_new").isNull(), F.col(f"__old.{c}")).otherwise(F.col(f"__new.{c}")).alias(c)
        for c in compared
    ]
    return (
        joined.select(change.alias(change_col), *keys, *values)
        .filter(F.col(change_col).isNotNull())
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Per key, the ``carry`` columns of the row with the largest ``order`` tuple."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carry])


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str],
    operation: str,
    values: Sequence[str],
    deletes: Column,
    upserts: Column,
) -> DataFrame:
    """Apply the latest change per key to ``base``.

    Repeated copies of a change do no harm. Rows matching neither ``deletes`` nor ``upserts`` (such as before-images) are ignored.
    The latest change wins: a delete removes the key, an insert or update sets
    ``values`` and adds the key if absent.
    """
    relevant = changes.filter(deletes | upserts).withColumn("__delete", deletes)
    latest = latest_per_key(relevant, keys, [*sequence, operation], ["__delete", *values])
    untouched = base.join(latest.select(*keys), list(keys), "left_anti")
    written = latest.filter(~F.col("__delete")).select(*keys, *values)
    return untouched.select(*keys, *values).unionByName(written)


def merge_change_logs(
    new: DataFrame,
    old: DataFrame,
    identity: Sequence[str],
    after: Column,
    overrides: dict[str, Column],
) -> DataFrame:
    """Carry old log rows past a cursor that the new log lacks into the new log.

    ``overrides`` sets columns of the carried rows (the new instance name and
    columns the old instance does not have).
    """
    carried = old.filter(after).join(new.select(*identity), list(identity), "left_anti")
    carried = carried.withColumns(overrides).select(*new.columns)
    return new.unionByName(carried)
