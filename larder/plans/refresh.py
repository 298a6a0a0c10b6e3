"""Refreshing every table in dependency order, from landing to the published aggregates.

Steps run in a fixed order; each writes its tables under one warehouse folder
and later steps read what earlier ones stored, so gold never recomputes silver
from raw JSON. The order facts grow by the orders that arrived since the last
refresh; those already in them are not parsed again. A step whose inputs failed is
skipped; once all others have run, the refresh fails and names the tables that are
missing. Otherwise it reports the rows of every table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.plans import dimensions, facts, landing, marts
from larder.plans.ingest import conform_order_history
from larder.schemas import MENU_KEY
from larder.session import use_utc
from larder.sources.keyed import read_stored
from larder.sources.tables import read_table, write_table
from larder.streaming import orders as order_streams
from larder.streaming.runner import RECORDS_PER_TASK, stream_glob, topic_records

log = logging.getLogger(__name__)

REPORT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


class RefreshError(RuntimeError):
    """Some tables could not be refreshed; those that don't need them are up to date."""


class Refresh:
    """One refresh run over ``source_root`` into ``warehouse``."""

    def __init__(self, spark: SparkSession, source_root: str, warehouse: str):
        self.spark = use_utc(spark)
        self.src = source_root
        self.wh = warehouse.rstrip("/")
        self.written: dict[str, str] = {}
        self.failed: set[str] = set()

    def path(self, layer: str, table: str) -> str:
        return f"{self.wh}/{layer}/{table}"

    def table(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.written[name])

    def step(self, outputs: list[str], reads: list[str], run: Callable[[], dict[str, str]]) -> None:
        if any(r in self.failed or r not in self.written for r in reads):
            self.failed.update(outputs)
            return
        try:
            self.written.update(run())
        except Exception:
            log.exception("refresh step for %s failed", outputs)
            self.failed.update(outputs)

    def run(self) -> DataFrame:
        spark, src = self.spark, self.src
        bronze = f"{self.wh}/bronze"
        report = landing.land_source_snapshots(spark, src, bronze).collect()
        for row in report:
            if row.status == "ok":
                self.written[row.source_table] = f"{bronze}/{row.source_table}"
            else:
                self.failed.add(row.source_table)

        def dims() -> dict[str, str]:
            out = {}
            for name, source, key in (("dim_customers", "customers", ["customer_id"]), ("dim_restaurants", "restaurants", ["restaurant_id"])):
                path = self.path("silver", name)
                dimensions.upsert_dimension(spark, self.table(source), path, key)
                out[name] = path
            out["dim_menu_items"] = self.path("silver", "dim_menu_items")
            menu = dimensions.menu_dimension(read_table(spark, src, "menu_snapshots"), self.table("menu_items"))
            dimensions.upsert_dimension(spark, menu, out["dim_menu_items"], MENU_KEY)
            return out

        self.step(["dim_customers", "dim_restaurants", "dim_menu_items"], ["customers", "restaurants", "menu_items"], dims)

        def bronze_orders() -> dict[str, str]:
            history_folder = self.path("bronze", "history_stream")
            order_streams.land_unseen_history(spark, conform_order_history(self.table("historical_orders")), history_folder)
            every_core = RECORDS_PER_TASK * spark.sparkContext.defaultParallelism
            live = topic_records(spark, files=stream_glob(src, "order_messages"), max_per_batch=every_core)
            target = self.path("bronze", "orders")
            order_streams.run_bronze_orders(spark, live, history_folder, target, self.path("_checkpoints", "orders"))
            return {"orders": target}

        self.step(["orders"], ["historical_orders"], bronze_orders)

        def silver() -> dict[str, str]:
            lines = self.path("_parsed", "orders_with_lines")
            order_streams.run_order_lines(spark, self.written["orders"], lines, self.path("_checkpoints", "orders_with_lines"))
            out = {}
            for name, run in (("fact_orders", order_streams.run_fact_orders), ("fact_order_items", order_streams.run_fact_order_items)):
                out[name] = self.path("silver", name)
                run(spark, lines, out[name], self.path("_checkpoints", name))
            return out

        self.step(["fact_orders", "fact_order_items"], ["orders"], silver)

        def reviews() -> dict[str, str]:
            path = self.path("silver", "fact_reviews")
            write_table(facts.fact_reviews(self.table("reviews"), read_table(spark, src, "review_answers")), path)
            return {"fact_reviews": path}

        self.step(["fact_reviews"], ["reviews"], reviews)

        def daily() -> dict[str, str]:
            path = self.path("gold", "daily_sales_summary")
            write_table(marts.daily_sales_summary(self.table("fact_orders")), path, partition_by=["order_date"])
            return {"daily_sales_summary": path}

        self.step(["daily_sales_summary"], ["fact_orders"], daily)

        def scorecard() -> dict[str, str]:
            path = self.path("gold", "restaurant_reviews")
            write_table(marts.restaurant_reviews(self.table("fact_reviews"), self.table("dim_restaurants")), path)
            return {"restaurant_reviews": path}

        self.step(["restaurant_reviews"], ["fact_reviews", "dim_restaurants"], scorecard)

        def profiles() -> dict[str, str]:
            path = self.path("gold", "customer_360")
            profile = marts.customer_360(
                self.table("dim_customers"),
                self.table("dim_restaurants"),
                self.table("fact_orders"),
                self.table("fact_order_items"),
                self.table("fact_reviews"),
            )
            write_table(profile, path)
            return {"customer_360": path}

        self.step(
            ["customer_360"],
            ["dim_customers", "dim_restaurants", "fact_orders", "fact_order_items", "fact_reviews"],
            profiles,
        )

        if self.failed:
            raise RefreshError(f"not refreshed: {', '.join(sorted(self.failed))}")
        counts = [(name, self.table(name).count()) for name in self.written]
        return spark.createDataFrame(counts, REPORT)


def refresh_all(spark: SparkSession, source_root: str, warehouse: str) -> DataFrame:
    """Refresh every table and report rows per table written."""
    return Refresh(spark, source_root, warehouse).run()
