"""Publishing the tables of all three layers under catalog names.

Each layer is a schema; a table carries its layer as the property ``quality``. Later
layers are built from the tables of earlier ones, read by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import facts, marts
from larder.plans.ingest import conform_order_history, decode_order_messages, stamp_lineage, union_orders
from larder.plans.landing import SOURCE_TABLES
from larder.sources.tables import read_table, store_table

SCHEMAS = {"bronze": "01_bronze", "silver": "02_silver", "gold": "03_gold"}
PUBLISHED = "schema_name string, table_name string, quality string, partition_columns array<string>, rows long"


class Catalog:
    """Tables of the three layers, with their files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.published: list[tuple[str, str]] = []
        for schema in SCHEMAS.values():
            spark.sql(f"create schema if not exists `{schema}` location '{folder}/{schema}'")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{SCHEMAS[layer]}`.`{name}`")

    def publish(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table ``name`` of a layer and tag it."""
        full = f"`{SCHEMAS[layer]}`.`{name}`"
        writer = df.write.mode("overwrite").option("path", f"{self.folder}/{SCHEMAS[layer]}/{name}")
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(full)
        self.spark.sql(f"alter table {full} set tblproperties ('quality' = '{layer}')")
        self.published.append((layer, name))

    def report(self) -> DataFrame:
        """Layer tag, partition columns and rows of every published table, as the catalog has them."""
        rows = []
        for layer, name in self.published:
            full = f"`{SCHEMAS[layer]}`.`{name}`"
            quality = self.spark.sql(f"show tblproperties {full} ('quality')").first()["value"]
            parts = [c.name for c in self.spark.catalog.listColumns(full) if c.isPartition]
            rows.append((SCHEMAS[layer], name, quality, parts, self.spark.table(full).count()))
        return self.spark.createDataFrame(rows, PUBLISHED)


def publish_catalog_tables(spark: SparkSession, source_root: str, folder: str) -> DataFrame:
    """Store every table of the three layers by name and report them."""
    catalog = Catalog(spark, folder)
    for name in SOURCE_TABLES:
        catalog.publish("bronze", name, stamp_lineage(read_table(spark, source_root, name), name))
    live = decode_order_messages(read_table(spark, source_root, "order_messages", ["value"]))
    history = conform_order_history(catalog.table("bronze", "historical_orders")).where(F.col("order_id").isNotNull())
    catalog.publish("bronze", "orders", union_orders(live, history))

    for name in ("customers", "restaurants", "menu_items"):
        catalog.publish("silver", f"dim_{name}", catalog.table("bronze", name))
    orders = store_table(facts.with_lines(catalog.table("bronze", "orders")), folder, "_parsed/orders_with_lines")
    catalog.publish("silver", "fact_orders", facts.fact_orders(orders))
    catalog.publish("silver", "fact_order_items", facts.fact_order_items(orders))
    answers = read_table(spark, source_root, "review_answers")
    catalog.publish("silver", "fact_reviews", facts.fact_reviews(catalog.table("bronze", "reviews"), answers))

    silver = {name: catalog.table("silver", name) for name in ("dim_customers", "dim_restaurants", "fact_orders", "fact_order_items", "fact_reviews")}
    catalog.publish("gold", "daily_sales_summary", marts.daily_sales_summary(silver["fact_orders"]), ["order_date"])
    catalog.publish("gold", "restaurant_reviews", marts.restaurant_reviews(silver["fact_reviews"], silver["dim_restaurants"]))
    catalog.publish("gold", "customer_360", marts.customer_360(*silver.values()))
    return catalog.report()
