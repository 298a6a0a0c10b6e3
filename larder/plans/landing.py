"""Landing extracts in bronze, exporting them as CSV and reading CSV exports back.

Landing writes each source table with lineage columns, replacing earlier
contents, and counts the rows while writing them. A table that fails to land is
logged, reported and does not stop the others.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans.ingest import conform_order_history, stamp_lineage, trim_headers
from larder.session import use_utc
from larder.sources.csvfiles import iso_utc_text, read_csv_text, write_csv
from larder.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# The relational extracts landed in bronze.
SOURCE_TABLES = ["restaurants", "menu_items", "customers", "historical_orders", "reviews"]

LANDING_REPORT = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def land_table(df: DataFrame, name: str, target: str, loaded_at: dt.datetime) -> int:
    """Write one extract with lineage to ``target``, returning the rows counted by the write."""
    written = Observation()
    write_table(stamp_lineage(df, name, F.lit(loaded_at)).observe(written, F.count(F.lit(1)).alias("rows")), target)
    return written.get["rows"]


def land_source_snapshots(
    spark: SparkSession,
    source_root: str,
    bronze_root: str,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Land every extract under ``bronze_root/<table>`` and report rows per table.

    Tables load in a session of their own: a session that has observed a write can't
    serialize later machine-learning jobs.
    """
    loader = use_utc(spark.newSession())
    loaded_at = dt.datetime.now(dt.timezone.utc)
    report = []
    for name in tables:
        try:
            rows = land_table(read_table(loader, source_root, name), name, f"{bronze_root}/{name}", loaded_at)
            report.append((name, rows, "ok"))
        except Exception:
            log.exception("%s failed to land", name)
            report.append((name, 0, "failed"))
    return spark.createDataFrame(report, LANDING_REPORT)


def export_orders_csv(conformed: DataFrame, path: str) -> None:
    """Write conformed history as CSV sorted by order time (nulls last), then id."""
    ordered = conformed.orderBy(F.col("order_timestamp").asc_nulls_last(), F.col("order_id").asc())
    write_csv(
        ordered.select(
            "order_id",
            iso_utc_text(F.col("order_timestamp")).alias("order_timestamp"),
            "restaurant_id",
            "customer_id",
            "order_type",
            "items",
            F.col("total_amount").cast("string").alias("total_amount"),
            "payment_method",
            "order_status",
        ),
        path,
    )


def export_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Write reviews as CSV sorted by review time (nulls last), then id."""
    ordered = reviews.orderBy(F.col("review_timestamp").asc_nulls_last(), F.col("review_id").asc())
    write_csv(
        ordered.select(
            "review_id",
            "order_id",
            "customer_id",
            "restaurant_id",
            "review_text",
            F.col("rating").cast("string").alias("rating"),
            iso_utc_text(F.col("review_timestamp")).alias("review_timestamp"),
        ),
        path,
    )


def read_back_sorted(spark: SparkSession, path: str, time_col: str, id_col: str) -> DataFrame:
    """A CSV export read back as text, in its written order."""
    df = read_csv_text(spark, path)
    return df.orderBy(F.try_to_timestamp(F.col(time_col)).asc_nulls_last(), F.col(id_col).asc())


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an order export in CSV into the order schema.

    Header names are trimmed, every cell is read as text (the text ``None``
    stays text), quoted JSON cells come back whole, and times and totals are
    parsed as for the conformed history; ``created_at`` is dropped. Both the
    history's export (time column ``timestamp``) and :func:`export_orders_csv`
    output (``order_timestamp``) are accepted.
    """
    df = trim_headers(read_csv_text(spark, path))
    if "timestamp" not in df.columns and "order_timestamp" in df.columns:
        df = df.withColumnRenamed("order_timestamp", "timestamp")
    return conform_order_history(df)
