"""Hand-built order cases: parsing, rules, calendar fields and the sales aggregates."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators.quality import rule_report
from larder.plans import facts, ingest, marts
from larder.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS

LINE = {"item_id": "ITEM-1", "name": "Dal", "category": "Main Course", "quantity": 2, "unit_price": 5.5, "subtotal": 11.0}


def history_rows(spark, rows):
    cols = ["order_id", "timestamp", "restaurant_id", "customer_id", "order_type", "items",
            "total_amount", "payment_method", "order_status", "created_at"]
    schema = ", ".join(f"{c} {'double' if c == 'total_amount' else 'string'}" for c in cols)
    return spark.createDataFrame(rows, schema)


def order(order_id="O1", ts="2024-01-07T10:00:00", items=None, total=11.0, payment="cash", status="delivered",
          order_type="dine_in", customer="C1", restaurant="R1"):
    items = json.dumps([LINE]) if items is None else items
    return (order_id, ts, restaurant, customer, order_type, items, total, payment, status, "x")


def bronze_of(spark, rows):
    return ingest.stamp_lineage(ingest.conform_order_history(history_rows(spark, rows)), "historical_orders")


def test_timestamp_forms(spark):
    rows = [order("A", "2024-01-07T01:30:00+04:00"), order("B", "2024-01-07 20:19:28.5"),
            order("C", "2024-01-07"), order("D", "N/A"), order("E", ""), order("F", None),
            order("G", "2024-01-07T10:00:00Z")]
    got = {r.order_id: r for r in facts.order_candidates(bronze_of(spark, rows)).collect()}
    a = got["A"]
    assert (a.order_date, a.order_hour, a.day_of_week, a.is_weekend) == (dt.date(2024, 1, 6), 21, "Saturday", True)
    assert got["B"].order_timestamp == dt.datetime(2024, 1, 7, 20, 19, 28, 500000)
    for bad in "CDEF":
        assert got[bad].order_timestamp is None and got[bad].is_weekend is False
    assert got["G"].order_hour == 10


def test_rules_drop_each_failure_and_count_both(spark):
    rows = [
        order("ok"), order(None), order("t", ts="bad"), order("c", customer=None), order("r", restaurant=None),
        order("i", items="[]"), order("z", total=0.0), order("s", status="cancelled"), order("p", payment="voucher"),
        order("two", payment="CARD", status=None), order("conf", status="confirmed"), order("cut", items='[{"item_id": "A"'),
    ]
    b = bronze_of(spark, rows)
    kept = {r.order_id for r in facts.fact_orders(b).collect()}
    assert kept == {"ok", "conf"}
    candidates = facts.order_candidates(b)
    report = {r.rule: r for r in rule_report(candidates, facts.fact_order_rules(), "fact_orders").collect()}
    assert report["valid_payment_method"].failed == 2
    assert report["valid_order_status"].failed == 2
    assert report["_all"].passed == 2 and report["_all"].failed == len(rows) - 2
    assert all(r.passed + r.failed == r.rows for r in report.values())


def test_lines_keep_rejected_orders_and_drop_bad_quantities(spark):
    items = json.dumps([LINE, dict(LINE, item_id="ITEM-2", quantity=0), dict(LINE, item_id="ITEM-3", quantity="2")])
    b = bronze_of(spark, [order("O1", items=items, payment="voucher")])
    cand = facts.order_candidates(b).collect()[0]
    assert cand.item_count == 3
    lines = facts.fact_order_items(b).collect()
    assert [l.item_id for l in lines] == ["ITEM-1"]
    assert lines[0].unit_price == Decimal("5.50") and lines[0].quantity == 2
    assert facts.fact_orders(b).count() == 0


def test_repeated_order_counts_once_in_orders_twice_in_revenue(spark):
    b = bronze_of(spark, [order("O1", total=1.00), order("O1", total=1.01), order("O2", order_type="takeaway", total=2.0)])
    day = marts.daily_sales_summary(facts.fact_orders(b)).collect()[0]
    assert day.total_orders == 2 and day.total_revenue == Decimal("4.01")
    assert day.avg_order_value == Decimal("1.34")
    assert (day.dine_in_orders, day.takeaway_orders, day.delivery_orders) == (1, 1, 0)


def test_half_up_mean_of_two_amounts(spark):
    b = bronze_of(spark, [order("A", total=1.00), order("B", total=1.01)])
    assert marts.daily_sales_summary(facts.fact_orders(b)).collect()[0].avg_order_value == Decimal("1.01")


def test_large_revenue_does_not_overflow(spark):
    rows = [order(f"O{i}", total=99999999.99) for i in range(3)]
    day = marts.daily_sales_summary(facts.fact_orders(bronze_of(spark, rows))).collect()[0]
    assert day.total_revenue == Decimal("299999999.97")


def test_loyalty_thresholds(spark):
    spends = [999.99, 1000.0, 1999.99, 2000.0, 4999.99, 5000.0]
    rows = [order(f"O{i}", customer=f"C{i}", total=s) for i, s in enumerate(spends)]
    customers = spark.createDataFrame([(f"C{i}",) for i in range(7)], "customer_id string")
    got = {r.customer_id: r for r in marts.loyalty_tiers(facts.fact_orders(bronze_of(spark, rows)), customers).collect()}
    assert [got[f"C{i}"].loyalty_tier for i in range(6)] == ["Bronze", "Silver", "Silver", "Gold", "Gold", "Platinum"]
    assert [got[f"C{i}"].is_vip for i in range(6)] == [False] * 5 + [True]
    assert got["C6"].loyalty_tier is None and got["C6"].lifetime_spend == 0 and got["C6"].is_vip is False


def test_favorites_break_ties_by_smallest_name(spark):
    rows = [order("O1", restaurant="R1"), order("O2", restaurant="R2"), order("O3", restaurant="R3", customer="C2")]
    restaurants = spark.createDataFrame([("R1", "Zest"), ("R2", "Amber"), ("R3", "Zest")], "restaurant_id string, name string")
    fo = facts.fact_orders(bronze_of(spark, rows))
    fav = {r.customer_id: (r.restaurant_name, r.order_rows) for r in marts.favorite_restaurant(fo, restaurants).collect()}
    assert fav == {"C1": ("Amber", 1), "C2": ("Zest", 1)}


def test_favorite_item_counts_repeated_orders_four_times(spark):
    items = json.dumps([dict(LINE, name="Dal", quantity=1), dict(LINE, item_id="ITEM-2", name="Chai", quantity=3)])
    b = bronze_of(spark, [order("O1", items=items, total=20.0), order("O1", items=items, total=20.0),
                          order("O2", items=json.dumps([dict(LINE, name="Dal", quantity=10)]), total=5.0, payment="voucher")])
    fav = marts.favorite_item(facts.fact_orders(b), facts.fact_order_items(b)).collect()
    assert [(r.favorite_item, r.total_quantity) for r in fav] == [("Chai", 12)]


def test_nesting_then_exploding_returns_the_lines(spark):
    items = json.dumps([dict(LINE, item_id="B"), dict(LINE, item_id="A"), dict(LINE, item_id="A")])
    b = bronze_of(spark, [order("O1", items=items, total=33.0)])
    lines = facts.fact_order_items(b)
    docs = marts.nest_order_lines(lines)
    doc = docs.collect()[0]
    assert doc.line_count == 3 and [l.item_id for l in doc.lines] == ["A", "A", "B"]
    assert doc.total_amount == Decimal("33.00")
    back = marts.explode_order_lines(docs).collect()
    original = lines.select("order_id", "item_id", F.col("item_name").alias("name"), F.col("item_category").alias("category"),
                            "quantity", "unit_price", "subtotal").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, original))


def test_union_keeps_live_rows_without_lineage(spark):
    msg = json.dumps({"order_id": "L1", "timestamp": "2024-06-20T10:00:00Z", "restaurant_id": "R1", "customer_id": "C1",
                      "order_type": "delivery", "items": [LINE], "total_amount": "12.5", "payment_method": "card",
                      "order_status": "confirmed", "created_at": "x"})
    records = spark.createDataFrame([(msg.encode(),), (b"not json",), (b"\xff\xfe",)], "value binary")
    live = ingest.decode_order_messages(records)
    rows = ingest.union_orders(live, bronze_of(spark, [order("H1")])).collect()
    assert [c for c in rows[0].asDict()] == ORDER_COLUMNS + LINEAGE_COLUMNS
    l1 = [r for r in rows if r.order_id == "L1"][0]
    assert l1.total_amount is None and l1._source_table is None and json.loads(l1.items) == [LINE]
    assert sum(1 for r in rows if r.order_id is None) == 2
