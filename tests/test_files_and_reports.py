"""CSV round trips, approximate aggregates and plan shape."""

import json

from pyspark.sql import functions as F

from larder import jobs
from larder.plans import facts, landing, marts
from larder.sources.csvfiles import read_csv_text, write_csv
from tests.test_orders import LINE, bronze_of, order
from tests.test_reviews import review_rows


def test_order_csv_round_trip_keeps_json_cells(spark, tmp_path):
    items = json.dumps([dict(LINE, name='Dal, "special"'), LINE])
    rows = [order("O1", items=items, ts="2024-01-01T10:00:00.000250"), order("O2", ts=None, total=None), order("O3", items="None")]
    conformed = bronze_of(spark, rows).drop("_load_timestamp", "_source_table")
    path = str(tmp_path / "orders")
    landing.export_orders_csv(conformed, path)
    back = {r.order_id: r for r in read_csv_text(spark, path).collect()}
    assert json.loads(back["O1"].items) == json.loads(items)
    assert back["O1"].order_timestamp == "2024-01-01T10:00:00.000250"
    assert back["O3"].items == "None" and back["O3"].total_amount == "11.00"
    assert back["O2"].order_timestamp is None and back["O2"].total_amount is None
    reread = {r.order_id: r for r in landing.read_order_csv(spark, path).collect()}
    assert reread["O1"].items == items and reread["O1"].total_amount == conformed.collect()[0].total_amount


def test_review_csv_keeps_multiline_text(spark, tmp_path):
    # Review texts below are made up for the test.
    texts = ["  Line one,\nline \"two\"  ", "Spicy 🌶️ खाना", "plain"]
    revs = review_rows(spark, [(f"R{i}", t, 5) for i, t in enumerate(texts)])
    path = str(tmp_path / "reviews")
    landing.export_reviews_csv(revs, path)
    back = {r.review_id: r.review_text for r in read_csv_text(spark, path).collect()}
    assert back == {f"R{i}": t for i, t in enumerate(texts)}


def test_large_csv_file_is_split_unless_cells_hold_line_breaks(spark, tmp_path):
    # Texts below are made up for the test.
    rows = [(str(i), f'{{"name": "Dal, {i}"}}', " x ") for i in range(2000)]
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        for name, more in (("plain", []), ("broken", [("n", "two\nlines", "y")]), ("returns", [("r", "two\rlines", "y")])):
            path = str(tmp_path / name)
            write_csv(spark.createDataFrame(rows + more, "id string, items string, note string").coalesce(1), path)
            back = read_csv_text(spark, path)
            assert sorted(map(tuple, back.collect())) == sorted(rows + more)
            assert (back.rdd.getNumPartitions() > 1) == (not more)
    finally:
        spark.conf.set(size, before)


def test_approximate_counts_and_quantiles_within_bounds(spark, sample_dir):
    fo = jobs.silver_orders(spark, sample_dir)
    exact = {r.order_date: r for r in fo.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c")).collect()}
    for r in marts.approx_daily_distinct_counts(fo).collect():
        assert abs(r.est_orders - exact[r.order_date].o) <= max(1, round(0.05 * exact[r.order_date].o))
        assert abs(r.est_customers - exact[r.order_date].c) <= max(1, round(0.05 * exact[r.order_date].c))
    values = {}
    for r in fo.select("restaurant_id", "total_amount").collect():
        values.setdefault(r.restaurant_id, []).append(r.total_amount)
    for r in marts.approx_order_value_quantiles(fo).collect():
        vals = values[r.restaurant_id]
        n = len(vals)
        for p, v in ((0.5, r.median_value), (0.9, r.p90_value)):
            below = sum(1 for x in vals if x <= v)
            assert abs(below - p * n) <= 0.01 * n + 1


def test_fact_plan_prunes_columns_and_stays_in_the_jvm(spark, sample_dir):
    plan = jobs.daily_sales_summary(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = jobs.live_orders(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in scan
