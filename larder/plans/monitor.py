"""Operational reports: profiles of the inputs, refresh-log views and audits.

Each report is one or two aggregations over the inputs; none collects rows to
the driver. Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a
per-task top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.jsontext import whole_json
from larder.functions.money import money_sum
from larder.functions.timeparse import parse_iso_utc
from larder.operators.skew import join_dimension
from larder.plans.ingest import message_text
from larder.schemas import BIG_MONEY, ORDER_MESSAGE

FLOW_DETAILS = T.StructType(
    [
        T.StructField("flow_definition", T.StructType([T.StructField("output_dataset", T.StringType())])),
        T.StructField(
            "flow_progress",
            T.StructType(
                [
                    T.StructField("status", T.StringType()),
                    T.StructField("metrics", T.StructType([T.StructField("num_output_rows", T.LongType())])),
                ]
            ),
        ),
        T.StructField("planning_information", T.StringType()),
    ]
)


def order_source(source_table: Column) -> Column:
    """'history' for landed history rows, 'live' for the rest."""
    return F.when(source_table == "historical_orders", F.lit("history")).otherwise(F.lit("live"))


def profile_orders(orders: DataFrame) -> DataFrame:
    """Row and order counts, time range, unparsable times and amount per source."""
    return orders.groupBy(order_source(F.col("_source_table")).alias("source")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("order_timestamp").alias("first_order_time"),
        F.max("order_timestamp").alias("last_order_time"),
        F.count_if(F.col("order_timestamp").isNull()).alias("null_times"),
        money_sum(F.col("total_amount")).alias("total_amount_sum"),
    )


def order_value_distribution(orders: DataFrame) -> DataFrame:
    """Rows and amounts per source, order status and order type, values as written."""
    return orders.groupBy(
        order_source(F.col("_source_table")).alias("source"), "order_status", "order_type"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(money_sum(F.col("total_amount")), F.lit(0).cast(BIG_MONEY)).alias("total_amount_sum"),
    )


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Count, time range, empty texts and mean text length per rating value."""
    blank = F.col("review_text").isNull() | F.col("review_text").rlike(r"(?U)^\s*\z")
    return reviews.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("review_timestamp").alias("first_review_time"),
        F.max("review_timestamp").alias("last_review_time"),
        F.count_if(blank).alias("empty_texts"),
        F.avg(F.char_length("review_text")).cast("double").alias("mean_text_chars"),
    )


def _flow_details(log: DataFrame) -> DataFrame:
    return log.select("*", whole_json(F.col("details"), FLOW_DETAILS).alias("d"))


def latest_flow_events(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest events carrying planning information, newest first."""
    parsed = _flow_details(log).filter(F.col("d.planning_information").isNotNull())
    return (
        parsed.orderBy(F.col("timestamp").desc(), F.col("id").asc())
        .limit(n)
        .select(
            "id",
            "timestamp",
            F.col("d.flow_definition.output_dataset").alias("output_dataset"),
            F.col("d.flow_progress.status").alias("status"),
            F.col("d.planning_information").alias("planning_information"),
        )
    )


def flow_status_summary(log: DataFrame) -> DataFrame:
    """Progress events, latest time and output rows per dataset and status."""
    parsed = _flow_details(log).filter(F.col("d.flow_progress.status").isNotNull())
    return parsed.groupBy(
        F.col("d.flow_definition.output_dataset").alias("output_dataset"),
        F.col("d.flow_progress.status").alias("status"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.max("timestamp").alias("last_time"),
        F.sum("d.flow_progress.metrics.num_output_rows").cast("long").alias("output_rows"),
    )


REPEAT_COMPARED = ["order_timestamp", "restaurant_id", "customer_id", "total_amount", "payment_method", "order_status"]


def repeated_orders(orders: DataFrame) -> DataFrame:
    """Order ids present in two or more bronze rows, with copies per source.

    ``same_values`` compares the smallest and largest hash of the id's value tuples
    (nulls compare equal): fixed-size measures, which need no sort of the rows.
    """
    values = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in REPEAT_COMPARED])
    history = F.col("_source_table") == "historical_orders"
    grouped = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.coalesce(history, F.lit(False))).alias("history_copies"),
            F.min(F.xxhash64(values)).alias("lo"),
            F.max(F.xxhash64(values)).alias("hi"),
        )
        .filter(F.col("copies") >= 2)
    )
    return grouped.select(
        "order_id",
        "copies",
        "history_copies",
        (F.col("copies") - F.col("history_copies")).alias("live_copies"),
        (F.col("lo") == F.col("hi")).alias("same_values"),
    )


def orphan_order_references(fact_orders: DataFrame, restaurants: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders whose restaurant or customer is missing from the dimensions.

    Orders of a house account are checked where they are. Fact rows are then reduced per
    ``(order_id, restaurant_id, customer_id)`` before they meet the restaurants.
    """
    known_r = restaurants.select("restaurant_id", F.lit(True).alias("r_known")).dropDuplicates(["restaurant_id"])
    known_c = customers.select("customer_id", F.lit(True).alias("c_known")).dropDuplicates(["customer_id"])
    orders = fact_orders.select("order_id", "restaurant_id", "customer_id", "total_amount")
    per_ref = join_dimension(orders, known_c, "customer_id", "left").groupBy("order_id", "restaurant_id", "customer_id", "c_known").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast(BIG_MONEY)).alias("amount")
    )
    flagged = per_ref.join(known_r, "restaurant_id", "left")
    r_missing = F.col("r_known").isNull()
    c_missing = F.col("c_known").isNull()
    missing = (
        F.when(r_missing & c_missing, F.lit("both"))
        .when(r_missing, F.lit("restaurant"))
        .when(c_missing, F.lit("customer"))
    )
    per_order = flagged.groupBy("order_id").agg(
        F.min(F.when(missing.isNotNull(), F.struct("restaurant_id", "customer_id", missing.alias("missing")))).alias("m"),
        F.sum("n").alias("rows"),
        F.sum("amount").cast(BIG_MONEY).alias("total_amount_sum"),
    )
    return per_order.filter(F.col("m").isNotNull()).select(
        "order_id",
        F.col("m.restaurant_id").alias("restaurant_id"),
        F.col("m.customer_id").alias("customer_id"),
        F.col("m.missing").alias("missing"),
        "rows",
        "total_amount_sum",
    )


def late_message_report(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Messages, late messages and largest delay per UTC order date."""
    envelope = whole_json(message_text(F.col("value")), ORDER_MESSAGE)
    read = records.select(F.col("timestamp").alias("broker_time"), F.explode(F.array(envelope["timestamp"])).alias("order_time"))
    times = read.select("broker_time", parse_iso_utc(F.col("order_time")).alias("order_time")).filter(F.col("order_time").isNotNull())
    delay = F.unix_micros("broker_time") - F.unix_micros("order_time")
    micros = 1_000_000
    max_delay = F.max(delay)
    return times.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > late_after_seconds * micros).alias("late_messages"),
        ((max_delay - F.pmod(max_delay, F.lit(micros))) / micros).cast("long").alias("max_delay_seconds"),
    )
