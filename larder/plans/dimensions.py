"""Dimensions kept current from landed extracts, and change-log jobs.

A stored dimension is updated by version: readers switch to a load once it is complete,
so a stopped write or a failed check (such as a repeated key) leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.changes import (
    apply_changes,
    diff_snapshots,
    latest_per_key,
    merge_change_logs,
    repeated_keys,
    require_unique,
    upsert,
)
from larder.schemas import CUSTOMER_COLUMNS, MENU_KEY, MENU_VALUE_COLUMNS
from larder.sources.keyed import KeyedTable

CUSTOMER_KEY = ["customer_id"]
CHANGE_IDENTITY = ["start_lsn", "seqval", "operation"]
# Change-log operation codes: delete, insert, row before update, row after update.
OP_DELETE, OP_INSERT, OP_BEFORE_UPDATE, OP_AFTER_UPDATE = 1, 2, 3, 4


def upsert_dimension(spark: SparkSession, snapshot: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert a landed extract into the dimension stored at ``path``.

    Creates the dimension on the first load; later loads rewrite only the buckets that
    hold keys of the extract. Fails, leaving the dimension unchanged, when the extract
    repeats a key. Returns the stored dimension.
    """
    require_unique(snapshot, keys)
    dimension = KeyedTable(spark, path, keys)
    if dimension.exists():
        dimension.update(snapshot, lambda rows, changes: upsert(rows, changes, keys))
    else:
        dimension.create(snapshot)
    return dimension.read()


def menu_extracts(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Every menu extract as rows ordered by ``(is_current, snapshot_date)``."""
    cols = MENU_KEY + MENU_VALUE_COLUMNS
    dated = snapshots.select(F.lit(False).alias("is_current"), "snapshot_date", *cols)
    now = current.select(F.lit(True).alias("is_current"), F.lit(None).cast("date").alias("snapshot_date"), *cols)
    return dated.unionByName(now)


def menu_dimension(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """The menu dimension after upserting each extract in date order, current last.

    Sequential upserts that never delete leave, per key, the values of the
    latest extract holding it; that is one aggregation over all extracts.
    """
    extracts = menu_extracts(snapshots, current)
    require_unique(extracts, MENU_KEY, scope=["is_current", "snapshot_date"])
    return latest_per_key(extracts, MENU_KEY, ["is_current", "snapshot_date"], MENU_VALUE_COLUMNS)


def diff_menu(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Changes from the latest earlier menu extract to the current menu."""
    last = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    old = snapshots.join(last, "snapshot_date", "left_semi")
    return diff_snapshots(old, current, MENU_KEY, MENU_VALUE_COLUMNS)


def menu_price_history(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Per menu key, its price in every extract holding it, in extract order."""
    extracts = menu_extracts(snapshots, current)
    grouped = extracts.groupBy(*MENU_KEY).agg(
        F.sort_array(F.collect_list(F.struct("is_current", "snapshot_date", "price"))).alias("__seen"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("is_current").alias("on_current_menu"),
    )
    prices = F.transform("__seen", lambda s: s["price"])
    changes = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.size("__seen") - 1, F.lit(1))),
            lambda i: (i < F.size("__seen")) & ~F.element_at(prices, i).eqNullSafe(F.element_at(prices, i + 1)),
        )
    )
    return grouped.select(
        *MENU_KEY,
        prices.alias("prices"),
        "first_seen",
        "on_current_menu",
        changes.cast("int").alias("price_changes"),
        F.array_min(prices).alias("min_price"),
        F.array_max(prices).alias("max_price"),
    )


def apply_customer_changes(customers: DataFrame, log: DataFrame) -> DataFrame:
    """The customer table after applying the latest captured change per customer.

    Copies of a change in two capture instances need no removal: the latest stays the latest.
    """
    op = F.col("operation")
    return apply_changes(
        customers.select(*CUSTOMER_COLUMNS),
        log,
        CUSTOMER_KEY,
        ["start_lsn", "seqval"],
        "operation",
        [c for c in CUSTOMER_COLUMNS if c not in CUSTOMER_KEY],
        deletes=op == OP_DELETE,
        upserts=op.isin(OP_INSERT, OP_AFTER_UPDATE),
    )


def merge_customer_change_logs(
    log: DataFrame, new_instance: str = "dbo_customers_v2", old_instance: str = "dbo_customers_v1", cursor: int = 0
) -> DataFrame:
    """The new capture instance's rows plus old rows past ``cursor`` it lacks."""
    new = log.filter(F.col("capture_instance") == new_instance)
    old = log.filter(F.col("capture_instance") == old_instance)
    return merge_change_logs(
        new,
        old,
        CHANGE_IDENTITY,
        F.col("start_lsn") > cursor,
        {"capture_instance": F.lit(new_instance), "marketing_opt_in": F.lit(None).cast("boolean")},
    )


__all__ = [
    "apply_customer_changes",
    "diff_menu",
    "menu_dimension",
    "menu_price_history",
    "merge_customer_change_logs",
    "repeated_keys",
    "upsert_dimension",
]
