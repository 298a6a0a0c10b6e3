"""Silver layer: validated order, order-line and review facts.

Each fact has a *candidates* step (parse and shape, no filtering) and a rule
set. The fact is the candidates filtered by ``enforce``; the quality report
counts the same rules over the same candidates. All steps are narrow, so the
facts stream as well as they batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.answers import answer_columns, parse_answer
from larder.functions.jsontext import whole_json
from larder.functions.money import to_money
from larder.functions.timeparse import calendar_fields
from larder.operators.quality import enforce
from larder.schemas import ORDER_LINES, SENTIMENTS

# Order statuses accepted by the order rules: the historical and live values,
# including both spellings of the confirmation status.
ORDER_STATUSES = ["completed", "pending", "ready", "delivered", "preparing", "confirm", "confirmed"]
# Payment methods accepted by the order rules.
PAYMENT_METHODS = ["cash", "card", "wallet"]


def parse_lines(items: Column) -> Column:
    """``items`` JSON text to an array of lines; null unless it is a JSON array."""
    return whole_json(items, ORDER_LINES)


def with_lines(orders: DataFrame) -> DataFrame:
    """Bronze orders with their typed ``lines`` in place of the JSON text, for jobs that build both order facts."""
    return orders.withColumn("lines", F.explode(F.array(parse_lines(F.col("items"))))).drop("items")


def _lines(orders: DataFrame) -> Column:
    return F.col("lines") if "lines" in orders.columns else parse_lines(F.col("items"))


def fact_order_rules() -> dict[str, Column]:
    """The eight named rules every fact order must meet."""
    return {
        "valid_order_id": F.col("order_id").isNotNull(),
        "valid_order_timestamp": F.col("order_timestamp").isNotNull(),
        "valid_customer_id": F.col("customer_id").isNotNull(),
        "valid_restaurant_id": F.col("restaurant_id").isNotNull(),
        "valid_item_count": F.col("item_count") > 0,
        "valid_total_amount": F.col("total_amount") > 0,
        "valid_order_status": F.col("order_status").isin(*ORDER_STATUSES),
        "valid_payment_method": F.col("payment_method").isin(*PAYMENT_METHODS),
    }


def fact_order_item_rules() -> dict[str, Column]:
    """The seven named rules every fact order line must meet."""
    return {
        "valid_order_id": F.col("order_id").isNotNull(),
        "valid_item_id": F.col("item_id").isNotNull(),
        "valid_restaurant_id": F.col("restaurant_id").isNotNull(),
        "valid_order_timestamp": F.col("order_timestamp").isNotNull(),
        "valid_quantity": F.col("quantity") > 0,
        "valid_unit_price": F.col("unit_price") > 0,
        "valid_subtotal": F.col("subtotal") > 0,
    }


def fact_review_rules() -> dict[str, Column]:
    """The two named rules every labelled review must meet."""
    return {
        "valid_sentiment": F.col("sentiment").isin(*SENTIMENTS),
        "valid_rating": F.col("rating") > 0,
    }


def order_candidates(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One candidate fact row per bronze order row, with calendar fields and the columns to ``keep``.

    ``item_count`` is the number of lines (not units); null when ``items``
    does not parse.
    """
    lines = _lines(orders)
    cal = calendar_fields(F.col("order_timestamp"))
    # The generator keeps the rules above it, so the lines are parsed once per row.
    counted = orders.withColumn("item_count", F.explode(F.array(F.size(lines))))
    return counted.select(
        "order_id",
        "order_timestamp",
        cal["order_date"].alias("order_date"),
        cal["order_hour"].alias("order_hour"),
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        "restaurant_id",
        "customer_id",
        "order_type",
        "item_count",
        F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
        "payment_method",
        "order_status",
        *keep,
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Valid orders: candidates meeting all eight order rules."""
    return enforce(order_candidates(orders), fact_order_rules())


def order_line_candidates(orders: DataFrame) -> DataFrame:
    """One candidate per line of every bronze order row (repeats repeat).

    Null, empty or unparsable ``items`` give no lines.
    """
    exploded = orders.select(
        "order_id",
        "restaurant_id",
        "order_timestamp",
        F.explode(_lines(orders)).alias("line"),
    )
    return exploded.select(
        "order_id",
        F.col("line.item_id").alias("item_id"),
        "restaurant_id",
        "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"),
        F.col("line.name").alias("item_name"),
        F.col("line.category").alias("item_category"),
        F.col("line.quantity").alias("quantity"),
        to_money(F.col("line.unit_price")).alias("unit_price"),
        to_money(F.col("line.subtotal")).alias("subtotal"),
    )


def fact_order_items(orders: DataFrame) -> DataFrame:
    """Valid order lines: candidates meeting all seven line rules."""
    return enforce(order_line_candidates(orders), fact_order_item_rules())


def chosen_answers(answers: DataFrame) -> DataFrame:
    """Per review, the stored answer of the highest attempt with non-null text.

    Identical repeated answer rows count once. A window over ``review_id``
    keeps one row per review; each review has a handful of attempts, so no
    group grows with the data.
    """
    present = answers.filter(F.col("analysis_json").isNotNull()).select(
        "review_id", "attempt", "analysis_json"
    )
    ranked = present.withColumn(
        "__rank",
        F.row_number().over(
            Window.partitionBy("review_id").orderBy(F.col("attempt").desc(), F.col("analysis_json"))
        ),
    )
    return ranked.filter(F.col("__rank") == 1).drop("__rank", "attempt")


REVIEW_FACT_COLUMNS = (
    ["review_id", "order_id", "customer_id", "restaurant_id", "rating", "review_text", "analysis_json", "sentiment"]
    + [c for issue in ("delivery", "food_quality", "pricing", "portion_size") for c in (f"issue_{issue}", f"issue_{issue}_reason")]
    + ["review_timestamp"]
)


def label_reviews(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Each review with its chosen answer's raw text and typed fields."""
    return with_answer_fields(reviews.join(chosen_answers(answers), "review_id", "left"))


def with_answer_fields(reviews: DataFrame) -> DataFrame:
    """Typed fields of the answer in ``analysis_json``, next to the review's columns."""
    answer = parse_answer(F.col("analysis_json"))
    return reviews.select(
        "review_id",
        "order_id",
        "customer_id",
        "restaurant_id",
        "rating",
        "review_text",
        "analysis_json",
        *answer_columns(answer),
        "review_timestamp",
    )


def review_candidates(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Labelled reviews before the sentiment and rating rules."""
    return label_reviews(reviews, answers).select(*REVIEW_FACT_COLUMNS)


def fact_reviews(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Labelled reviews meeting the sentiment and rating rules."""
    return enforce(review_candidates(reviews, answers), fact_review_rules())
