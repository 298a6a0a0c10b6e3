"""Refreshing the daily sales table for the dates a batch of new orders touches.

Every batch of fact rows is stored in its own folder of the order fact, partitioned by
``order_date``; a repeated batch replaces its folder, so a restart neither loses nor
doubles orders. Only the touched dates are recomputed: a literal list of them prunes the
scan of the fact, and dynamic partition overwrite leaves every other date of the daily
table as it is. Late orders for old dates simply touch those dates again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import facts
from larder.plans.marts import daily_sales_summary

DAILY_COLUMNS = [
    "order_date", "total_orders", "total_revenue", "avg_order_value", "unique_customers",
    "unique_restaurants", "dine_in_orders", "takeaway_orders", "delivery_orders",
]


def refresh_daily_sales(spark: SparkSession, new_rows: DataFrame, batch_id: int, fact_path: str, daily_path: str) -> None:
    """Store ``new_rows`` as batch ``batch_id`` of the order fact and recompute their dates' sales."""
    batch_path = f"{fact_path}/batch={batch_id}"
    # Without the hint every task would write a file for each date.
    new_rows.hint("rebalance", F.col("order_date")).write.mode("overwrite").partitionBy("order_date").parquet(batch_path)
    # At most one value per calendar day.
    batch = spark.read.schema(new_rows.schema).parquet(batch_path)
    touched = [row.order_date for row in batch.select("order_date").distinct().collect()]
    if not touched:
        return
    rows = spark.read.parquet(fact_path).where(F.col("order_date").isin(touched))
    (
        daily_sales_summary(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(daily_path)
    )


def stream_daily_sales(orders: DataFrame, fact_path: str, daily_path: str, checkpoint: str) -> None:
    """Refresh daily sales after each micro-batch of the bronze order stream ``orders``."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_daily_sales(batch.sparkSession, facts.fact_orders(batch), batch_id, fact_path, daily_path)

    (
        orders.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("daily_sales")
        .start()
        .awaitTermination()
    )


def read_daily_sales(spark: SparkSession, daily_path: str) -> DataFrame:
    """The stored daily sales table, columns in published order."""
    return spark.read.parquet(daily_path).select(*[F.col(c) for c in DAILY_COLUMNS])
