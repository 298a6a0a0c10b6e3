"""Upserts, snapshot diffs, change logs and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators.changes import DuplicateKeyError, diff_snapshots, upsert
from larder.plans import dimensions
from larder.schemas import MENU_KEY, MENU_VALUE_COLUMNS
from larder.sources.keyed import KeyedTable, read_stored

CUST = "customer_id string, name string, email string, phone string, city string, join_date date"
LOG = ("capture_instance string, start_lsn bigint, seqval bigint, operation int, update_mask int, commit_time timestamp, "
       "customer_id string, name string, email string, phone string, city string, join_date date, marketing_opt_in boolean")
T0 = dt.datetime(2024, 1, 1)


def test_upsert_updates_inserts_keeps_and_is_idempotent(spark, tmp_path):
    old = spark.createDataFrame([("A", "Pune"), ("B", "Goa"), (None, "x")], "customer_id string, city string")
    snap = spark.createDataFrame([("A", "Mumbai"), ("C", "Delhi"), ("a", "lower")], "customer_id string, city string")
    got = sorted(upsert(old, snap, ["customer_id"]).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([("A", "Mumbai"), ("B", "Goa"), (None, "x"), ("C", "Delhi"), ("a", "lower")], key=str)
    path = str(tmp_path / "dim")
    first = dimensions.upsert_dimension(spark, snap, path, ["customer_id"]).collect()
    again = dimensions.upsert_dimension(spark, snap, path, ["customer_id"]).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_repeated_snapshot_key_fails_and_leaves_dimension(spark, tmp_path):
    path = str(tmp_path / "dim")
    good = spark.createDataFrame([("A", "Pune")], "customer_id string, city string")
    dimensions.upsert_dimension(spark, good, path, ["customer_id"])
    bad = spark.createDataFrame([("B", "x"), ("B", "y")], "customer_id string, city string")
    with pytest.raises(DuplicateKeyError):
        dimensions.upsert_dimension(spark, bad, path, ["customer_id"])
    assert [tuple(r) for r in read_stored(spark, path).collect()] == [("A", "Pune")]


def menu(spark, rows):
    return spark.createDataFrame(rows, "restaurant_id string, item_id string, name string, category string, "
                                       "price decimal(10,2), ingredients string, is_vegetarian boolean, spice_level string")


def test_diff_then_apply_gives_new_snapshot(spark):
    from decimal import Decimal as D
    old = menu(spark, [("R", "1", "Dal", "Main", D("5.00"), None, True, "None"), ("R", "2", "Tea", "Drink", D("1.00"), "a", None, None),
                       ("R", "3", "Naan", "Bread", D("2.00"), "b", True, "Mild")])
    new = menu(spark, [("R", "1", "Dal", "Main", D("5.00"), None, True, "None"), ("R", "2", "tea", "Drink", D("1.00"), "a", None, None),
                       ("R", "4", "Kheer", "Dessert", D("3.00"), None, True, "Hot")])
    changes = diff_snapshots(old, new, MENU_KEY, MENU_VALUE_COLUMNS)
    kinds = {(r.item_id, r.change) for r in changes.collect()}
    assert kinds == {("2", "update"), ("3", "delete"), ("4", "insert")}
    kept = old.join(changes.select(*MENU_KEY), MENU_KEY, "left_anti")
    applied = kept.unionByName(changes.filter(F.col("change") != "delete").drop("change"))
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))


def test_menu_dimension_takes_latest_extract(spark):
    from decimal import Decimal as D
    snaps = menu(spark, [("R", "9", "Mango", "Drink", D("4.00"), None, True, "None")]).withColumn("snapshot_date", F.lit(dt.date(2024, 1, 15)))
    snaps = snaps.unionByName(menu(spark, [("R", "9", "Mango", "Drink", D("4.50"), None, True, "None"),
                                           ("R", "1", "Dal", "Main", D("5.00"), None, True, "None")]).withColumn("snapshot_date", F.lit(dt.date(2024, 4, 15))))
    current = menu(spark, [("R", "1", "Dal", "Main", D("6.00"), None, True, "Hot")])
    dim = {r.item_id: r.price for r in dimensions.menu_dimension(snaps, current).collect()}
    assert dim == {"9": D("4.50"), "1": D("6.00")}
    hist = {r.item_id: r for r in dimensions.menu_price_history(snaps, current).collect()}
    assert hist["9"].prices == [D("4.00"), D("4.50")] and hist["9"].price_changes == 1 and not hist["9"].on_current_menu
    assert hist["1"].prices == [D("5.00"), D("6.00")] and hist["1"].first_seen == dt.date(2024, 4, 15)


def change_log(spark, rows):
    full = [(ci, lsn, seq, op, 0, T0, cid, name, None, None, None, None, None) for ci, lsn, seq, op, cid, name in rows]
    return spark.createDataFrame(full, LOG)


def test_latest_change_wins_and_deletes_remove(spark):
    customers = spark.createDataFrame([("A", "a", None, None, None, None), ("B", "b", None, None, None, None),
                                       ("C", "c", None, None, None, None)], CUST)
    log = change_log(spark, [
        ("v1", 10, 1, 3, "A", "old"), ("v1", 10, 1, 4, "A", "new"), ("v2", 10, 1, 4, "A", "new"),
        ("v1", 20, 1, 1, "B", None), ("v1", 5, 1, 4, "B", "older"),
        ("v2", 30, 1, 2, "D", "d"), ("v2", 31, 1, 4, "D", "d2"),
    ])
    got = {r.customer_id: r.name for r in dimensions.apply_customer_changes(customers, log).collect()}
    assert got == {"A": "new", "C": "c", "D": "d2"}
    again = {r.customer_id: r.name for r in dimensions.apply_customer_changes(customers, log.unionByName(log)).collect()}
    assert again == got


def test_merge_logs_carries_missing_rows_once(spark):
    log = change_log(spark, [("dbo_customers_v1", 1, 1, 2, "A", "a"), ("dbo_customers_v1", 2, 1, 4, "A", "b"),
                             ("dbo_customers_v2", 2, 1, 4, "A", "b"), ("dbo_customers_v2", 3, 1, 1, "A", None)])
    merged = dimensions.merge_customer_change_logs(log)
    ids = sorted((r.start_lsn, r.seqval, r.operation) for r in merged.collect())
    assert ids == [(1, 1, 2), (2, 1, 4), (3, 1, 1)]
    assert {r.capture_instance for r in merged.collect()} == {"dbo_customers_v2"}
    twice = dimensions.merge_customer_change_logs(merged.unionByName(log.filter(F.col("capture_instance") == "dbo_customers_v1")))
    assert twice.count() == 3
    past_cursor = dimensions.merge_customer_change_logs(log, cursor=1)
    assert past_cursor.count() == 2


def test_update_rewrites_only_buckets_with_changes_and_survives_a_stop(spark, tmp_path):
    rows = spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"))
    table = KeyedTable(spark, str(tmp_path), ["k"], buckets=8)
    table.create(rows)
    change = spark.createDataFrame([("7", "new"), ("x", "new")], "k string, v string")
    merge = lambda old, new: upsert(old, new, ["k"])

    def stopped(old, new):
        upsert(old, new, ["k"]).write.parquet(str(tmp_path / "data" / "v=000000000001" / "_bucket=0"))
        raise RuntimeError("stopped in the middle")

    with pytest.raises(RuntimeError):
        table.update(change, stopped)
    assert table.read().where("v = 'new'").count() == 0
    table.update(change, merge, version=1)
    table.update(change, merge, version=1)
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {str(i): "old" for i in range(200)} | {"7": "new", "x": "new"}
    assert len([p for p in (tmp_path / "data" / "v=000000000001").iterdir() if p.name.startswith("_bucket=")]) <= 2
    emptied = lambda old, new: old.join(new.select("k"), "k", "left_anti")
    table.update(table.read(), emptied)
    assert table.read().count() == 0 and table.read().columns == ["k", "v"]


def test_items_that_left_the_menu_stay_in_the_dimension(spark, tmp_path):
    from decimal import Decimal as D

    from larder import jobs
    for load, item in enumerate(("1", "2")):
        source = str(tmp_path / f"source{load}")
        now = menu(spark, [("R", item, f"dish {load}", "Main", D("5.00"), None, True, "None")])
        now.write.parquet(f"{source}/menu_items.parquet")
        now.limit(0).withColumn("snapshot_date", F.lit(T0.date())).write.parquet(f"{source}/menu_snapshots.parquet")
        got = jobs.upsert_dim_menu_items(spark, source, str(tmp_path / "warehouse"))
    assert sorted(r.item_id for r in got.collect()) == ["1", "2"]
