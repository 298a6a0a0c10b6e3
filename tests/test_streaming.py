"""Streams give the batch result in any batch split and survive restarts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from larder.plans import facts, incremental, ingest, marts
from larder.streaming import customers as customer_stream
from larder.streaming import orders as order_streams
from larder.streaming.runner import run_batches, topic_records
from tests.test_changes import CUST, LOG, T0
from tests.test_orders import LINE, bronze_of, history_rows, order


def write_messages(spark, folder, orders_):
    rows = []
    for i, (oid, ts) in enumerate(orders_):
        value = json.dumps({"order_id": oid, "timestamp": ts, "restaurant_id": "R1", "customer_id": "C1", "order_type": "delivery",
                            "items": [LINE], "total_amount": 11.0, "payment_method": "card", "order_status": "pending"})
        rows.append((oid.encode(), value.encode(), "orders", 0, i, dt.datetime(2024, 6, 20), 0))
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int") \
        .coalesce(1).write.mode("append").parquet(folder)


def test_bronze_stream_restarts_without_repeats(spark, tmp_path):
    base = str(tmp_path)
    topic, hist = f"{base}/topic", f"{base}/history"
    write_messages(spark, topic, [("L1", "2024-06-20T10:00:00Z")])
    snapshot = ingest.stamp_lineage(ingest.conform_order_history(history_rows(spark, [order("H1"), order("H2")])), "historical_orders")
    assert order_streams.land_unseen_history(spark, snapshot, hist).count() == 2
    run = lambda: order_streams.run_bronze_orders(spark, topic_records(spark, files=topic), hist, f"{base}/orders", f"{base}/cp")
    run()
    assert spark.read.parquet(f"{base}/orders").count() == 3
    assert order_streams.land_unseen_history(spark, snapshot, hist).count() == 0
    write_messages(spark, topic, [("L2", "2024-06-21T10:00:00Z"), ("L1", "2024-06-20T10:00:00Z")])
    more = ingest.stamp_lineage(ingest.conform_order_history(history_rows(spark, [order("H1"), order("H3")])), "historical_orders")
    assert [r.order_id for r in order_streams.land_unseen_history(spark, more, hist).collect()] == ["H3"]
    run()
    ids = sorted(r.order_id for r in spark.read.parquet(f"{base}/orders").collect())
    assert ids == ["H1", "H2", "H3", "L1", "L1", "L2"]
    order_streams.run_fact_orders(spark, f"{base}/orders", f"{base}/fo", f"{base}/cp_fo")
    batch = facts.fact_orders(spark.read.parquet(f"{base}/orders"))
    assert sorted(map(tuple, spark.read.parquet(f"{base}/fo").collect())) == sorted(map(tuple, batch.collect()))


def test_customer_change_stream_matches_batch_in_any_split(spark, tmp_path):
    base = str(tmp_path)
    customers = spark.createDataFrame([("A", "a", None, None, None, None), ("B", "b", None, None, None, None)], CUST)
    log = lambda rows: spark.createDataFrame([("v1", l, s, op, 0, T0, c, n, None, None, None, None, None) for l, s, op, c, n in rows], LOG)
    # The newer change for A arrives in the first file, an older one later.
    log([(20, 1, 4, "A", "newest"), (21, 1, 1, "B", None)]).coalesce(1).write.mode("append").parquet(f"{base}/log")
    stream = lambda: spark.readStream.schema(log([]).schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/log")
    customer_stream.run_customer_changes(spark, customers, stream(), f"{base}/state", f"{base}/cp")
    log([(10, 1, 4, "A", "older"), (30, 1, 2, "C", "c")]).coalesce(1).write.mode("append").parquet(f"{base}/log")
    customer_stream.run_customer_changes(spark, customers, stream(), f"{base}/state", f"{base}/cp")
    customer_stream.run_customer_changes(spark, customers, stream(), f"{base}/state", f"{base}/cp")
    got = {r.customer_id: r.name for r in customer_stream.current_dimension(spark, f"{base}/state").collect()}
    assert got == {"A": "newest", "C": "c"}


def test_incremental_daily_sales_equals_full_refresh(spark, tmp_path):
    base = str(tmp_path)
    rows = [order("O1", ts="2024-01-01T10:00:00", total=5.0), order("O2", ts="2024-01-02T10:00:00", total=7.0),
            order("O3", ts="2024-01-01T12:00:00", total=9.0, order_type="takeaway"), order("O1", ts="2024-01-01T10:00:00", total=5.0)]
    all_facts = facts.fact_orders(bronze_of(spark, rows))
    # The second batch runs twice, as after a stop.
    parts = [(0, [rows[1]]), (1, [rows[0], rows[3]]), (1, [rows[0], rows[3]]), (2, [rows[2]])]
    for batch, part in parts:
        incremental.refresh_daily_sales(spark, facts.fact_orders(bronze_of(spark, part)), batch, f"{base}/fo", f"{base}/daily")
    got = incremental.read_daily_sales(spark, f"{base}/daily")
    want = marts.daily_sales_summary(all_facts).select(*incremental.DAILY_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_topic_files_share_a_batch_up_to_the_record_limit(spark, tmp_path):
    base = str(tmp_path)
    for i in range(5):
        write_messages(spark, f"{base}/topic", [(f"L{i}", "2024-06-20T10:00:00Z"), (f"M{i}", "2024-06-20T10:00:00Z")])
    sizes = []
    run_batches(topic_records(spark, files=f"{base}/topic", max_per_batch=5), lambda batch, _: sizes.append(batch.count()), f"{base}/cp", "sizes")
    assert sizes == [4, 4, 2]


def test_a_batch_stores_each_date_in_one_file(spark, tmp_path):
    rows = [order(f"O{i}", ts=f"2024-01-0{1 + i % 2}T10:00:00") for i in range(40)]
    incremental.refresh_daily_sales(spark, facts.fact_orders(bronze_of(spark, rows).repartition(4)), 0, f"{tmp_path}/fo", f"{tmp_path}/daily")
    assert len(list(tmp_path.glob("fo/batch=0/order_date=*/*.parquet"))) == 2
