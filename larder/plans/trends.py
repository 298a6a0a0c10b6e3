"""Gold layer: how customers, dishes and baskets develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import mean_as_double, money_sum
from larder.plans.dimensions import CHANGE_IDENTITY, CUSTOMER_KEY, OP_AFTER_UPDATE, OP_DELETE, OP_INSERT
from larder.schemas import BIG_MONEY, CUSTOMER_COLUMNS


def menu_item_daily_sales(fact_order_items: DataFrame) -> DataFrame:
    """Units and revenue per restaurant, item and order date."""
    return fact_order_items.groupBy("restaurant_id", "item_id", "order_date").agg(
        F.sum("quantity").cast("long").alias("units"), money_sum(F.col("subtotal")).alias("revenue")
    )


def customer_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Ordering customers and their spend per month of first order and months since.

    Orders are reduced to one row per customer and month first, so the step that finds a
    customer's first month sees a few rows per customer, however many orders there are.
    """
    monthly = fact_orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        money_sum(F.col("total_amount")).alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(BIG_MONEY).alias("revenue"))
    )
    # Every customer of a cohort ordered in its first month.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", cohort).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "revenue",
    )


def customer_history(customers: DataFrame, log: DataFrame, preferred_instance: str = "dbo_customers_v2") -> DataFrame:
    """Every version of each customer with its period of validity.

    A change that two capture instances hold counts once, with the values of
    ``preferred_instance``. Extract rows come before every change.
    """
    op = F.col("operation")
    carried = F.struct("commit_time", *CUSTOMER_COLUMNS)
    changes = (
        log.where(op.isin(OP_DELETE, OP_INSERT, OP_AFTER_UPDATE))
        .groupBy(*CHANGE_IDENTITY)
        .agg(F.max_by(carried, F.col("capture_instance") == preferred_instance).alias("change"))
        .select(*CHANGE_IDENTITY, "change.*")
    )
    events = changes.unionByName(customers.select(*CUSTOMER_COLUMNS), allowMissingColumns=True)
    in_order = Window.partitionBy(*CUSTOMER_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in CHANGE_IDENTITY])
    opens = ~op.eqNullSafe(OP_DELETE)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumns({
            "version": F.count_if(opens).over(so_far).cast("int"),
            "valid_to": F.lead("commit_time").over(in_order),
        })
        .where(opens)
        .select(
            "customer_id", "version", *[c for c in CUSTOMER_COLUMNS if c not in CUSTOMER_KEY],
            F.col("commit_time").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        )
    )


def item_review_scorecard(fact_order_items: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Ratings and complaints per menu item, from reviews of the orders that contained it.

    Lines of orders without a review leave before anything is grouped. A review counts
    once per item of its order, however many lines or copies the order has.
    """
    reviews = fact_reviews.where("order_id is not null").select(
        "order_id", "rating", "sentiment", "issue_food_quality", "issue_portion_size", "issue_pricing"
    )
    items = (
        fact_order_items.join(reviews.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id", "restaurant_id", "item_id")
        .agg(F.min("item_name").alias("item_name"))
    )
    return items.join(reviews, "order_id").groupBy("restaurant_id", "item_id").agg(
        F.min("item_name").alias("item_name"),
        F.count(F.lit(1)).alias("reviews"),
        mean_as_double(F.col("rating")).alias("avg_rating"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"),
        *[F.count_if(f"issue_{i}").alias(f"{i}_issues") for i in ("food_quality", "portion_size", "pricing")],
    )


def items_bought_together(fact_order_items: DataFrame) -> DataFrame:
    """Pairs of items that a restaurant's orders contain together, with their lift.

    An order holds at most the distinct items of one menu, so its pairs are bounded
    however often the order or its lines repeat. An item paired with itself counts the
    orders that contain it.
    """
    baskets = fact_order_items.groupBy("restaurant_id", "order_id").agg(F.collect_set("item_id").alias("items"))
    totals = baskets.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("restaurant_orders"))
    counts = (
        baskets.select("restaurant_id", "items", F.explode("items").alias("item_a"))
        .select("restaurant_id", "item_a", F.explode(F.filter("items", lambda b: b >= F.col("item_a"))).alias("item_b"))
        .groupBy("restaurant_id", "item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    alone = F.max(F.when(F.col("item_a") == F.col("item_b"), F.col("orders_together")))
    pairs = counts.withColumns({
        f"orders_{side}": alone.over(Window.partitionBy("restaurant_id", f"item_{side}")) for side in ("a", "b")
    }).where("item_a <> item_b")
    together = F.col("orders_together").cast("double") * F.col("restaurant_orders")
    return pairs.join(totals, "restaurant_id").select(
        "restaurant_id", "item_a", "item_b", "orders_together", "orders_a", "orders_b", "restaurant_orders",
        (together / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
