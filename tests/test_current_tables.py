"""Tables kept current by streams: equal to the batch result in any split and order of arrival."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from larder import jobs
from larder.plans import facts
from larder.sources.versions import complete_versions
from larder.streaming import current, quality
from larder.streaming.runner import table_stream
from tests.test_orders import LINE, bronze_of, history_rows, order

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def message(oid, offset, minute, status):
    value = json.dumps({"order_id": oid, "timestamp": "2024-06-20T10:00:00Z", "restaurant_id": "R1", "customer_id": "C1", "order_type": "delivery",
                        "items": [LINE], "total_amount": 11.0, "payment_method": "card", "order_status": status})
    return (None, value.encode(), "orders", 0, offset, dt.datetime(2024, 6, 20, 10, minute), 0)


def add(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_order_counts_once_whatever_arrives_first(spark, tmp_path):
    base = str(tmp_path)
    # The latest message comes first, then an older one and a redelivery; the history row of L2 comes before its message.
    add(spark.createDataFrame([message("L1", 5, 9, "ready"), message("L3", 1, 1, "unheard-of")], RECORD), f"{base}/live")
    add(history_rows(spark, [order("L2", status="completed")]), f"{base}/history")

    def run():
        live = table_stream(spark, f"{base}/live", spark.createDataFrame([], RECORD).schema, 1)
        landed = table_stream(spark, f"{base}/history", history_rows(spark, []).schema, 1)
        return current.run_current_orders(spark, live, landed, f"{base}/orders", f"{base}/cp")

    run()
    add(spark.createDataFrame([message("L1", 2, 3, "pending"), message("L1", 6, 9, "delivered"), message("L2", 3, 5, "pending")], RECORD), f"{base}/live")
    run()
    got = {r.order_id: (r.order_status, r.source, r.versions) for r in run().collect()}
    assert got == {"L1": ("delivered", "live", 3), "L2": ("completed", "history", 2)}


def test_many_batches_rewrite_the_table_once(spark, tmp_path):
    base = str(tmp_path)
    for minute in range(4):
        add(spark.createDataFrame([message("L1", minute, minute, "pending"), message(f"L2{minute}", 9, 9, "ready")], RECORD), f"{base}/live")
    add(history_rows(spark, [order("H1")]), f"{base}/history")
    live = table_stream(spark, f"{base}/live", spark.createDataFrame([], RECORD).schema, 1)
    landed = table_stream(spark, f"{base}/history", history_rows(spark, []).schema, 1)
    got = current.run_current_orders(spark, live, landed, f"{base}/orders", f"{base}/cp")
    assert got.count() == 6
    assert len(complete_versions(spark, f"{base}/orders/arrived")) == 4
    assert len(complete_versions(spark, f"{base}/orders/versions")) == 2


def test_reviews_and_answers_find_each_other(spark, sample_dir, tmp_path):
    base = str(tmp_path)
    tables = {name: spark.read.parquet(f"{sample_dir}/{name}.parquet") for name in ("reviews", "review_answers", "restaurants")}
    half = F.crc32(F.col("review_id").cast("binary")) % 2 == 0

    def run():
        streams = [table_stream(spark, f"{base}/{name}", tables[name].schema, 1) for name in ("reviews", "review_answers")]
        return current.run_review_scorecard(spark, *streams, tables["restaurants"], f"{base}/state", f"{base}/cp")

    add(tables["reviews"].where(half), f"{base}/reviews")
    add(tables["review_answers"].where(~half), f"{base}/review_answers")
    assert run().agg(F.sum("total_reviews")).first()[0] == 0
    add(tables["reviews"].where(~half), f"{base}/reviews")
    add(tables["review_answers"].where(half), f"{base}/review_answers")
    got = run()
    assert rows(got.drop("waiting_reviews")) == rows(jobs.restaurant_reviews(spark, sample_dir))
    answered = tables["review_answers"].where("analysis_json is not null").select("review_id")
    waiting = tables["reviews"].join(tables["restaurants"], "restaurant_id", "left_semi").join(answered, "review_id", "left_anti").count()
    assert got.agg(F.sum("waiting_reviews")).first()[0] == waiting


def test_rule_counts_of_a_stream_survive_a_stopped_batch(spark, tmp_path):
    base = str(tmp_path)
    bronze = bronze_of(spark, [order("O1"), order(None), order("O3", total=-1.0), order("O4")])
    for part in ("order_id = 'O1' or order_id is null", "order_id in ('O3', 'O4')"):
        add(bronze.where(part), f"{base}/bronze")
    fact = quality.CheckedFact("fact_orders", facts.order_candidates, facts.fact_order_rules(), f"{base}/out")
    write, stops = fact.write, [1]

    def stopping(batch, batch_id):
        write(batch, batch_id)
        if batch_id in stops:
            stops.remove(batch_id)
            raise RuntimeError("stopped after writing")

    fact.write = stopping
    run = lambda: quality.run_checked(table_stream(spark, f"{base}/bronze", bronze.schema, 1), [fact], f"{base}/cp", "checked")
    with pytest.raises(Exception, match="stopped after writing"):
        run()
    run()
    got = {r.rule: (r.rows, r.passed, r.failed) for r in quality.streamed_rule_report(spark, [fact]).collect()}
    assert got["valid_order_id"] == (4, 3, 1) and got["valid_total_amount"] == (4, 3, 1) and got["_all"] == (4, 2, 2)
    assert spark.read.parquet(fact.rows).count() == 2


def test_a_batch_is_kept_while_several_facts_read_it(spark, tmp_path):
    bronze = bronze_of(spark, [order("O1")])
    add(bronze, f"{tmp_path}/bronze")
    kept = []
    candidates = lambda rows: kept.append(rows.storageLevel.useMemory) or facts.order_candidates(rows)
    checked = [quality.CheckedFact(name, candidates, facts.fact_order_rules(), f"{tmp_path}/out") for name in ("a", "b")]
    quality.run_checked(table_stream(spark, f"{tmp_path}/bronze", bronze.schema, 1), checked, f"{tmp_path}/cp", "kept")
    assert kept == [True, True]


def test_streamed_rule_report_equals_the_batch_report(spark, sample_dir):
    assert rows(jobs.stream_quality_rule_report(spark, sample_dir)) == rows(jobs.quality_rule_report(spark, sample_dir))
