"""Bronze layer: landing extracts, conforming history and decoding the order topic.

These steps are narrow projections: no shuffle, no driver round trip. They run
unchanged on batch DataFrames and on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.jsontext import is_json_object, whole_json
from larder.functions.money import to_money
from larder.functions.timeparse import parse_iso_utc
from larder.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS, ORDER_MESSAGE


def stamp_lineage(df: DataFrame, source: str, loaded_at: Column | None = None) -> DataFrame:
    """Add ``_load_timestamp`` (one value per run) and ``_source_table``."""
    loaded = loaded_at if loaded_at is not None else F.current_timestamp()
    return df.withColumns(
        {"_load_timestamp": loaded.cast("timestamp"), "_source_table": F.lit(source)}
    )


def trim_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their names without surrounding blanks."""
    return df.toDF(*[c.strip() for c in df.columns])


def conform_order_history(history: DataFrame) -> DataFrame:
    """Bring exported history rows to the order schema.

    The time column ``timestamp`` becomes ``order_timestamp`` (UTC), the total
    is rounded half-up to two places and the export column ``created_at`` is
    dropped. Text columns are copied unchanged; ``items`` stays JSON text.
    Lineage columns, when present, are kept.
    """
    df = trim_headers(history)
    cols = [
        F.col("order_id").cast("string").alias("order_id"),
        parse_iso_utc(F.col("timestamp").cast("string")).alias("order_timestamp"),
        F.col("restaurant_id"),
        F.col("customer_id"),
        F.col("order_type"),
        F.col("items"),
        to_money(F.col("total_amount").try_cast("double")).alias("total_amount"),
        F.col("payment_method"),
        F.col("order_status"),
    ]
    cols += [F.col(c) for c in LINEAGE_COLUMNS if c in df.columns]
    return df.select(*cols)


def message_text(value: Column) -> Column:
    """A record value as UTF-8 text, invalid bytes replaced."""
    return F.make_valid_utf8(value.cast("string"))


def decode_order_messages(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode topic records into order rows, one per record.

    A value that is not a JSON object yields a row of nulls; a field of the
    wrong JSON type becomes null by itself. Transport fields are dropped, except those to ``keep``.
    """
    # The generator keeps filters above it, so the JSON is parsed once per record.
    envelope = whole_json(message_text(F.col("value")), ORDER_MESSAGE)
    msg = records.select(*keep, F.explode(F.array(envelope)).alias("m"))
    return msg.select(
        F.col("m.order_id").alias("order_id"),
        parse_iso_utc(F.col("m.timestamp")).alias("order_timestamp"),
        F.col("m.restaurant_id").alias("restaurant_id"),
        F.col("m.customer_id").alias("customer_id"),
        F.col("m.order_type").alias("order_type"),
        F.col("m.items").alias("items"),
        to_money(F.col("m.total_amount")).alias("total_amount"),
        F.col("m.payment_method").alias("payment_method"),
        F.col("m.order_status").alias("order_status"),
        *keep,
    )


def union_orders(live: DataFrame, history: DataFrame) -> DataFrame:
    """All orders: live rows and landed history, matched by name, repeats kept.

    Live rows have no lineage, so their lineage columns are null.
    """
    cols = ORDER_COLUMNS + LINEAGE_COLUMNS
    return live.unionByName(history, allowMissingColumns=True).select(*cols)


def undecodable_messages(records: DataFrame) -> DataFrame:
    """Records that cannot become an order row, with the first failing check.

    Checks, in order: the value is a JSON object ('not_json'); it has a text
    ``order_id`` ('no_order_id'); its ``timestamp`` is ISO date-time text
    ('bad_timestamp').
    """
    text = message_text(F.col("value"))
    parsed = F.try_parse_json(text)
    order_id = F.try_variant_get(parsed, "$.order_id", "variant")
    stamp = F.try_variant_get(parsed, "$.timestamp", "variant")
    is_object = is_json_object(text)
    has_id = F.coalesce(F.schema_of_variant(order_id) == "STRING", F.lit(False))
    stamp_text = F.when(F.schema_of_variant(stamp) == "STRING", F.try_variant_get(stamp, "$", "string"))
    good_time = parse_iso_utc(stamp_text).isNotNull()
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(~has_id, F.lit("no_order_id"))
        .when(~good_time, F.lit("bad_timestamp"))
    )
    return (
        records.select("topic", "partition", "offset", reason.alias("reason"), text.alias("value_text"))
        .filter(F.col("reason").isNotNull())
    )


def message_partition_summary(records: DataFrame) -> DataFrame:
    """Offset range, record count, gaps and broker time range per topic partition."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "first_time",
            "last_time",
        )
    )
