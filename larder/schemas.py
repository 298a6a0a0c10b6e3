"""Declared schemas of the order, order-line, classifier-answer and source tables.

JSON inputs are parsed with fixed schemas rather than inferred ones, so a
malformed record turns into nulls instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BIG_MONEY = T.DecimalType(18, 2)

# Columns of an order row, in order, as the bronze order table holds them.
ORDER_COLUMNS = [
    "order_id",
    "order_timestamp",
    "restaurant_id",
    "customer_id",
    "order_type",
    "items",
    "total_amount",
    "payment_method",
    "order_status",
]

LINEAGE_COLUMNS = ["_load_timestamp", "_source_table"]

# The live order message. ``items`` arrives as a JSON array but is kept as its
# JSON text, and ``total_amount`` must be a JSON number (a quoted number is
# rejected field by field).
ORDER_MESSAGE = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("items", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
)

# One order line inside ``items``. Numbers are read as JSON numbers only:
# a quoted or fractional quantity becomes null by itself.
ORDER_LINE = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)
ORDER_LINES = T.ArrayType(ORDER_LINE)

# The four issue kinds the review classifier reports on.
ISSUES = ["delivery", "food_quality", "pricing", "portion_size"]

# The classifier's answer. Flags are read as text so that both JSON booleans and
# the strings 'true'/'false' are accepted and anything else becomes null.
ANSWER_FIELDS = ["sentiment"] + [
    f for issue in ISSUES for f in (f"issue_{issue}", f"issue_{issue}_reason")
]
CLASSIFIER_ANSWER = T.StructType([T.StructField(f, T.StringType()) for f in ANSWER_FIELDS])

# Sentiment labels the classifier may give.
SENTIMENTS = ["positive", "neutral", "negative"]

# Raw records of the order topic, as a broker source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "city", "join_date"]
MENU_VALUE_COLUMNS = ["name", "category", "price", "ingredients", "is_vegetarian", "spice_level"]
MENU_KEY = ["restaurant_id", "item_id"]
