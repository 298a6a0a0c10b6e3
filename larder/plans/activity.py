"""Sales activity over any range of dates, from small summaries of single dates.

Ids of orders and customers are numbered once. A date's summary has bitmaps of the numbers
it saw, the revenue and a quantile sketch of its order values. All of these can be merged:
joined bitmaps count every id once however many dates it occurs on, and joined sketches
give quantiles of the whole range. New orders, late ones too, are merged into the summaries
of their own dates, and ranges are answered without reading an order again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.schemas import BIG_MONEY, MONEY
from larder.sources.keyed import KeyedTable
from larder.sources.versions import path_exists

COUNTED = {"orders": "order_id", "customers": "customer_id"}
#: Size of the sketches; ranks are then off by about a quarter of a percent.
SKETCH = 1000
#: Numbers given in one task lie in a range of this size.
TASK_RANGE = 33


def _seen(orders: DataFrame) -> DataFrame:
    """Each order and customer id once per date."""
    ids = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")) for kind, column in COUNTED.items()]))
    return orders.select("order_date", ids).where("id is not null").distinct()


def _numbers(spark: SparkSession, seen: DataFrame, path: str) -> DataFrame:
    """Numbers of all ids, after giving new ones to those without.

    Ids are numbered by their first date, so that a date's orders share few bitmaps.
    """
    new, first = seen.groupBy("kind", "id").agg(F.min("order_date").alias("first_date")), 0
    if path_exists(spark, path):
        known = spark.read.parquet(path)
        new = new.join(known, ["kind", "id"], "left_anti")
        first = ((known.agg(F.max("number")).first()[0] or 0) >> TASK_RANGE) + 1 << TASK_RANGE
    order = ["kind", "first_date", "id"]
    placed = new.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.select("kind", "id", (F.monotonically_increasing_id() + first).alias("number")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _summaries(orders: DataFrame, seen: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per date, one row with revenue and sketch and one for each bitmap."""
    bitmaps = seen.join(numbers, ["kind", "id"]).groupBy("order_date", "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
    )
    cents = (F.col("total_amount") * 100).cast("long")
    sales = orders.groupBy("order_date").agg(
        F.lit("sales").alias("kind"), F.sum(F.col("total_amount").cast(BIG_MONEY)).cast(BIG_MONEY).alias("revenue"),
        F.kll_sketch_agg_bigint(cents, SKETCH).alias("values"),
    )
    return bitmaps.unionByName(sales, allowMissingColumns=True)


def _merged(old: DataFrame, new: DataFrame) -> DataFrame:
    both = old.unionByName(new)
    bitmaps = both.where("kind <> 'sales'").groupBy("order_date", "kind", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    sales = both.where("kind = 'sales'").groupBy("order_date", "kind").agg(
        F.sum("revenue").cast(BIG_MONEY).alias("revenue"), F.kll_merge_agg_bigint("values", SKETCH).alias("values"))
    return bitmaps.unionByName(sales, allowMissingColumns=True).select(*old.columns)


def add_orders(spark: SparkSession, orders: DataFrame, folder: str, version: int | None = None) -> None:
    """Merge valid orders into the summaries stored under ``folder``; only those of their dates are rewritten.

    A load that may be repeated passes its own ``version``, from 1 on, and then counts once.
    """
    seen = _seen(orders)
    summaries = _summaries(orders, seen, _numbers(spark, seen, f"{folder}/id_numbers"))
    table = KeyedTable(spark, f"{folder}/summaries", ["order_date"])
    if not table.exists():
        table.create(summaries.limit(0))
    table.update(summaries, _merged, version)


def trailing_activity(spark: SparkSession, folder: str, windows: Sequence[int] = (7, 28, 91)) -> DataFrame:
    """Orders, customers, revenue and median order value of the days up to each date with orders."""
    stored = KeyedTable(spark, f"{folder}/summaries", ["order_date"]).read().withColumn("day", F.unix_date("order_date"))
    # One row per date with orders.
    sales = stored.where("kind = 'sales'")
    last = sales.agg(F.max("day")).first()[0]
    bitmaps = stored.where("kind <> 'sales'").select("kind", "bucket", "day", "bitmap")
    found = []
    for size in windows:
        every_day = bitmaps.groupBy("kind", "bucket").agg(F.min("day").alias("a"), F.max("day").alias("b"))
        every_day = every_day.select("kind", "bucket", F.explode(F.sequence("a", F.least(F.col("b") + size - 1, F.lit(last)))).alias("day"))
        range_of = Window.partitionBy("kind", "bucket").orderBy("day").rangeBetween(1 - size, 0)
        counted = every_day.join(bitmaps, ["kind", "bucket", "day"], "left").select(
            "day", "kind", F.bitmap_count(F.bitmap_or_agg("bitmap").over(range_of)).alias("n"))
        ids = counted.groupBy("day").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in COUNTED])
        up_to = Window.orderBy("day").rangeBetween(1 - size, 0)
        values = sales.select(
            "day", F.col("order_date").alias("range_end"), F.lit(size).alias("window_days"),
            F.sum("revenue").over(up_to).cast(BIG_MONEY).alias("revenue"),
            F.kll_merge_agg_bigint("values", SKETCH).over(up_to).alias("values"),
        )
        median = (F.kll_sketch_get_quantile_bigint("values", F.lit(0.5)).cast("decimal(12,0)") / 100).cast(MONEY)
        found.append(values.join(ids, "day").select("range_end", "window_days", "orders", "customers", "revenue", median.alias("median_order_value")))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
