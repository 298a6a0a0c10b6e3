"""Incremental bronze orders and order facts.

Bronze orders are the union of two streams: decoded topic records and the
landed-history folder. History reaches the stream by appending only orders the
folder does not hold yet (``land_unseen_history``), so reloading a snapshot
never repeats rows downstream. The facts stream over the bronze table with the
same row-wise functions as the batch facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import facts, ingest
from larder.sources.versions import folder_names, path_exists
from larder.streaming.runner import run_to_table, table_stream

# Files of stored orders per micro-batch. Rows are handled one by one, so a large batch needs no
# more memory, and it keeps all cores busy.
ORDER_FILES_PER_BATCH = 1000


def land_unseen_history(spark: SparkSession, snapshot: DataFrame, folder: str) -> DataFrame:
    """Append snapshot rows whose ``order_id`` the folder does not hold; return them.

    The returned rows are read from the files that were added, so they are exactly
    those written. Files already in the folder are never rewritten.
    """
    before = _data_files(spark, folder)
    candidates = snapshot.filter(F.col("order_id").isNotNull())
    if before:
        held = spark.read.parquet(folder).select("order_id")
        candidates = candidates.join(held, "order_id", "left_anti").select(*snapshot.columns)
    candidates.write.mode("append").parquet(folder)
    added = [f"{folder}/{name}" for name in sorted(_data_files(spark, folder) - before)]
    return spark.read.schema(snapshot.schema).parquet(*added) if added else spark.createDataFrame([], snapshot.schema)


def _data_files(spark: SparkSession, folder: str) -> set[str]:
    names = folder_names(spark, folder) if path_exists(spark, folder) else []
    return {name for name in names if not name.startswith(("_", "."))}


def bronze_order_stream(live_records: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Decoded live records and landed history rows as one stream."""
    return ingest.union_orders(ingest.decode_order_messages(live_records), history_rows)


def _order_rows(spark: SparkSession, path: str) -> DataFrame:
    return table_stream(spark, path, spark.read.parquet(path).schema, ORDER_FILES_PER_BATCH)


def run_bronze_orders(
    spark: SparkSession, live_records: DataFrame, history_folder: str, target: str, checkpoint: str
) -> None:
    """Append every new live record and landed history row to the bronze orders."""
    run_to_table(bronze_order_stream(live_records, _order_rows(spark, history_folder)), target, checkpoint, "bronze_orders")


def run_order_lines(spark: SparkSession, bronze_path: str, target: str, checkpoint: str) -> None:
    """Append newly arrived bronze rows with their parsed lines, from which both order facts can then be built."""
    run_to_table(facts.with_lines(_order_rows(spark, bronze_path)), target, checkpoint, "orders_with_lines")


def run_fact_orders(spark: SparkSession, orders_path: str, target: str, checkpoint: str) -> None:
    """Append valid orders of newly arrived bronze rows, with or without parsed lines, to the order fact."""
    run_to_table(facts.fact_orders(_order_rows(spark, orders_path)), target, checkpoint, "fact_orders")


def run_fact_order_items(spark: SparkSession, orders_path: str, target: str, checkpoint: str) -> None:
    """Append valid lines of newly arrived bronze rows, with or without parsed lines, to the order-line fact."""
    run_to_table(facts.fact_order_items(_order_rows(spark, orders_path)), target, checkpoint, "fact_order_items")


def run_fact_reviews(
    spark: SparkSession, reviews: DataFrame, answers: DataFrame, target: str, checkpoint: str
) -> None:
    """Label newly arrived reviews from stored answers and append the valid ones.

    ``reviews`` is a stream and ``answers`` a batch table, read when each
    micro-batch runs; answers must be stored before their reviews arrive.
    """
    run_to_table(facts.fact_reviews(reviews, answers), target, checkpoint, "fact_reviews")
