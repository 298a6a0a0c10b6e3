"""Edge cases of JSON texts, means, times, favourites and streamed files; all texts are made up for the tests."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.jsontext import is_json_object, whole_json
from larder.functions.money import half_up_mean
from larder.functions.timeparse import parse_iso_utc
from larder.plans import facts
from larder.plans.facts import parse_lines
from larder.plans.marts import favorite_restaurant, normalized_city
from larder.streaming.runner import run_to_table, table_stream
from tests.test_orders import bronze_of, order


def test_only_one_whole_json_object_counts(spark):
    good = ['{"a":"1"}', ' \n{"a":"1"}\n', '{"a":"1","b":{"c":2}}']
    bad = ['{"a":"1"} note', '{"a":"1"} note {x}', '{"a":"1"}] x', '{"a":"1"},{"a":"2"}', '{"a":"1"}{"a":"2"}', '["a"]', '"a"', "", '{"a":"1"', None,
           '{"a":"1"},"note":"x"', '{"a":"1"},"value":{"a":"1"}', '{"a":"1"}],[{"a":"1"}', '{"a":"1"}],"value":[{"a":"1"}']
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    read = whole_json(F.col("text"), T.StructType([T.StructField("a", T.StringType())]))
    for row in rows.select("text", "good", is_json_object(F.col("text")).alias("is"), read.alias("read")).collect():
        assert row["is"] == row.good, row.text
        assert (row.read is not None and row.read.a == "1") == row.good, row.text


def test_json_arrays_may_stand_between_white_space_only(spark):
    rows = spark.createDataFrame([("\n[1,2] ", 2), ("[1,2] junk", None), ('{"a":1}', None)], "text string, size int")
    for row in rows.select("text", "size", F.size(whole_json(F.col("text"), T.ArrayType(T.IntegerType()))).alias("n")).collect():
        assert row.n == row["size"], row.text


def test_lines_of_an_order_are_one_array_of_objects(spark):
    good, bad = ['[{"item_id":"a"}]', ' [{"item_id":"a"}]\n'], ['[{"item_id":"a"}],"note":1', '[{"item_id":"a"}],[{"item_id":"b"}]', '{"item_id":"a"}', '[{"item_id":"a"}']
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    for row in rows.select("text", "good", parse_lines(F.col("text"))["item_id"].alias("ids")).collect():
        assert row.ids == (["a"] if row.good else None), row.text


def test_a_mean_is_rounded_once(spark):
    rows = spark.range(20_001).select(F.when(F.col("id") < 10_000, "1.01").otherwise("1.00").cast("decimal(10,2)").alias("v"))
    assert str(rows.agg(half_up_mean(F.col("v"))).first()[0]) == "1.00"  # 1.00499975...
    assert str(rows.limit(0).agg(half_up_mean(F.col("v"))).first()[0]) == "None"


def test_times_and_cities_with_odd_white_space(spark):
    row = spark.createDataFrame([("2024-01-01T10:00:00\n", " Dubai ")], "t string, c string").select(
        parse_iso_utc(F.col("t")), normalized_city(F.col("c"))).first()
    assert row[0] is None and row[1] == "dubai"


def test_customer_of_an_unnamed_restaurant_is_kept(spark):
    orders = spark.createDataFrame([("c1", "r1"), ("c2", "r1"), ("c2", "r2")], "customer_id string, restaurant_id string")
    restaurants = spark.createDataFrame([("r1", None), ("r2", "Two")], "restaurant_id string, name string")
    found = {r.customer_id: r.restaurant_name for r in favorite_restaurant(orders, restaurants).collect()}
    assert found == {"c1": None, "c2": "Two"}


def test_streams_read_files_however_old(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    for n, days in ((1, 0), (2, 10)):
        before = set(os.listdir(source)) if n > 1 else set()
        spark.range(n, n + 1).coalesce(1).write.mode("append").parquet(source)
        for name in set(os.listdir(source)) - before:
            path = os.path.join(source, name)
            stamp = os.path.getmtime(path) - days * 86_400
            os.utime(path, (stamp, stamp))
        run_to_table(table_stream(spark, source, "id long", 1), target, str(tmp_path / "progress"))
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2]


def test_a_text_is_parsed_once_per_row(spark):
    orders = bronze_of(spark, [order("O1")])
    plan = facts.fact_orders(orders)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
