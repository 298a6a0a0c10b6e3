"""Gold layer: published sales, review and customer aggregates.

Design rules applied throughout:

* aggregate before joining, so joins see one row per key instead of facts;
* exact distinct counts are split so that order-level measures come from one
  pre-aggregation on ``(date, order_id)`` rather than a wide ``Expand``;
* joins to dimensions stay shuffle joins unless the dimension side is small
  enough for Spark's own size-checked broadcast;
* every mean is an exact decimal quotient rounded half-up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import half_up_ratio, mean_as_double, mean_money, money_sum
from larder.operators.ranking import favorite, top_n
from larder.operators.skew import join_dimension
from larder.schemas import BIG_MONEY, ISSUES, MONEY

# Order types reported as their own distinct-order columns.
ORDER_TYPES = ["dine_in", "takeaway", "delivery"]

# Loyalty tiers by inclusive lower bound of lifetime spend, highest first.
LOYALTY_TIERS = [("Platinum", 5000), ("Gold", 2000), ("Silver", 1000)]
DEFAULT_TIER = "Bronze"
VIP_SPEND = 5000


def daily_sales_summary(fact_orders: DataFrame) -> DataFrame:
    """Sales per order date.

    Order-level measures (distinct orders, per-type distinct orders, revenue
    and row counts) come from one pre-aggregation per ``(order_date,
    order_id)``; distinct customers and restaurants from a second aggregation
    per date. Both results are one row per date and join on that key.
    """
    per_order = fact_orders.groupBy("order_date", "order_id").agg(
        F.sum(F.col("total_amount").cast(BIG_MONEY)).alias("revenue"),
        F.count("total_amount").alias("amounts"),
        *[F.max(F.col("order_type") == t).alias(f"is_{t}") for t in ORDER_TYPES],
    )
    known = F.col("order_id").isNotNull()
    order_level = per_order.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("revenue").cast(BIG_MONEY).alias("total_revenue"),
        F.sum("amounts").alias("amounts"),
        *[F.count_if(known & F.coalesce(F.col(f"is_{t}"), F.lit(False))).alias(f"{t}_orders") for t in ORDER_TYPES],
    )
    people = fact_orders.groupBy("order_date").agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("restaurant_id").alias("unique_restaurants"),
    )
    return order_level.join(people, "order_date").select(
        "order_date",
        "total_orders",
        "total_revenue",
        half_up_ratio(F.col("total_revenue"), F.col("amounts")).cast(MONEY).alias("avg_order_value"),
        "unique_customers",
        "unique_restaurants",
        *[f"{t}_orders" for t in ORDER_TYPES],
    )


def _review_stats(fact_reviews: DataFrame) -> DataFrame:
    return fact_reviews.groupBy("restaurant_id").agg(
        F.count_distinct("review_id").alias("total_reviews"),
        mean_as_double(F.col("rating")).alias("avg_rating"),
        *[F.count_if(F.col("rating") == r).alias(f"rating_{r}_count") for r in (5, 4, 3, 2, 1)],
        *[F.count_if(F.col("sentiment") == s).alias(f"sentiment_{s}_count") for s in ("positive", "negative", "neutral")],
    )


def restaurant_reviews(fact_reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Review scorecard for every restaurant; zeros where it has no reviews."""
    stats = _review_stats(fact_reviews)
    measures = [c for c in stats.columns if c != "restaurant_id"]
    joined = restaurants.select(
        "restaurant_id", F.col("name").alias("restaurant_name"), "city"
    ).join(stats, "restaurant_id", "left")
    fills = [
        F.coalesce(F.col(m), F.lit(0.0) if m == "avg_rating" else F.lit(0).cast("long")).alias(m)
        for m in measures
    ]
    return joined.select("restaurant_id", "restaurant_name", "city", *fills)


def loyalty_tier(spend: Column) -> Column:
    """Tier from inclusive spend thresholds; null spend gives null."""
    expr = None
    for name, floor in LOYALTY_TIERS:
        cond = spend >= floor
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(spend.isNotNull(), expr.otherwise(F.lit(DEFAULT_TIER)))


def is_vip(spend: Column) -> Column:
    """Spend of at least the VIP threshold; false when null."""
    return F.coalesce(spend >= VIP_SPEND, F.lit(False))


def _order_stats(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum(F.col("total_amount")).alias("lifetime_spend"),
        mean_money(F.col("total_amount")).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    )


def loyalty_tiers(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend, tier and VIP flag for every customer."""
    spend = fact_orders.groupBy("customer_id").agg(money_sum(F.col("total_amount")).alias("spend"))
    joined = customers.select("customer_id").join(spend, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("spend"), F.lit(0).cast(BIG_MONEY)).alias("lifetime_spend"),
        loyalty_tier(F.col("spend")).alias("loyalty_tier"),
        is_vip(F.col("spend")).alias("is_vip"),
    )


def favorite_restaurant(fact_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per customer, the restaurant name with the most order rows.

    Rows are counted per ``(customer, restaurant_id)`` before the join, so the
    join sees at most one row per pair; names then merge in the top-1 step. A
    customer whose restaurants all lack a name gets a row with null.
    """
    per_restaurant = fact_orders.groupBy("customer_id", "restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_restaurant.join(
        restaurants.select("restaurant_id", F.col("name").alias("restaurant_name")), "restaurant_id"
    )
    return favorite(named, "customer_id", "restaurant_name", F.col("n"), weight_alias="order_rows", keep_unnamed=True)


def favorite_item(fact_orders: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Per customer, the item name with the largest quantity over valid orders.

    The order-to-line join is a multiset join, so both sides are reduced first:
    order rows per ``(order_id, customer_id)`` and quantity per ``(order_id,
    item_name)``. The joined weight is their product, which equals summing
    quantity over every pair of repeated rows, with far fewer rows shuffled.
    """
    orders = fact_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("copies"))
    lines = (
        fact_order_items.filter(F.col("item_name").isNotNull())
        .groupBy("order_id", "item_name")
        .agg(F.sum("quantity").alias("qty"))
    )
    joined = orders.join(lines, "order_id")
    return favorite(
        joined,
        "customer_id",
        "item_name",
        F.col("copies") * F.col("qty"),
        choice_alias="favorite_item",
        weight_alias="total_quantity",
    )


def customer_360(
    customers: DataFrame,
    restaurants: DataFrame,
    fact_orders: DataFrame,
    fact_order_items: DataFrame,
    fact_reviews: DataFrame,
) -> DataFrame:
    """One profile per customer; all features are keyed by ``customer_id``.

    Every feature is aggregated to one row per customer first, and the four
    left joins share that key, so Spark joins co-partitioned inputs.
    """
    orders = _order_stats(fact_orders)
    reviews = fact_reviews.groupBy("customer_id").agg(
        mean_money(F.col("rating")).alias("avg_rating_given"),
        F.count_distinct("review_id").alias("total_reviews"),
    )
    fav_restaurant = favorite_restaurant(fact_orders, restaurants).select("customer_id", "restaurant_name")
    fav_item = favorite_item(fact_orders, fact_order_items).select("customer_id", "favorite_item")
    base = customers.select(
        "customer_id", F.col("name").alias("customer_name"), "email", "city", "join_date"
    )
    joined = (
        base.join(orders, "customer_id", "left")
        .join(reviews, "customer_id", "left")
        .join(fav_restaurant, "customer_id", "left")
        .join(fav_item, "customer_id", "left")
    )
    zero_money = F.lit(0).cast(BIG_MONEY)
    return joined.select(
        "customer_id",
        "customer_name",
        "email",
        "city",
        "join_date",
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce("lifetime_spend", zero_money).alias("lifetime_spend"),
        F.coalesce("avg_order_value", F.lit(0).cast(MONEY)).alias("avg_order_value"),
        "last_order_date",
        loyalty_tier(F.col("lifetime_spend")).alias("loyalty_tier"),
        F.coalesce("avg_rating_given", F.lit(0).cast(MONEY)).alias("avg_rating_given"),
        F.coalesce("total_reviews", F.lit(0).cast("long")).alias("total_reviews"),
        "restaurant_name",
        "favorite_item",
        is_vip(F.col("lifetime_spend")).alias("is_vip"),
    )


def restaurant_daily_sales(fact_orders: DataFrame) -> DataFrame:
    """Distinct orders, revenue, mean order value and customers per restaurant and date."""
    return fact_orders.groupBy("restaurant_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("total_amount")).alias("revenue"),
        mean_money(F.col("total_amount")).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("customers"),
    )


def menu_item_sales(fact_order_items: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders for every current menu item."""
    sales = fact_order_items.groupBy("restaurant_id", "item_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum(F.col("subtotal")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        mean_money(F.col("unit_price")).alias("avg_unit_price"),
    )
    joined = menu_items.select("restaurant_id", "item_id", "name", "category", "price").join(
        sales, ["restaurant_id", "item_id"], "left"
    )
    return joined.select(
        "restaurant_id",
        "item_id",
        "name",
        "category",
        "price",
        F.coalesce("units_sold", F.lit(0).cast("long")).alias("units_sold"),
        F.coalesce("revenue", F.lit(0).cast(BIG_MONEY)).alias("revenue"),
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        "avg_unit_price",
    )


def category_daily_sales(fact_order_items: DataFrame) -> DataFrame:
    """Units, revenue, distinct orders and lines per order date and category."""
    return fact_order_items.groupBy("order_date", "item_category").agg(
        F.sum("quantity").cast("long").alias("units"),
        money_sum(F.col("subtotal")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def hourly_order_heatmap(fact_orders: DataFrame) -> DataFrame:
    """Distinct orders and revenue per weekday and hour of day."""
    return fact_orders.groupBy("day_of_week", "order_hour").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("total_amount")).alias("revenue"),
        F.max("is_weekend").alias("is_weekend"),
    )


def payment_mix_daily(fact_orders: DataFrame) -> DataFrame:
    """Distinct orders, revenue and share of the date's orders per payment method."""
    mix = fact_orders.groupBy("order_date", "payment_method").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("total_amount")).alias("revenue"),
    )
    per_day = fact_orders.groupBy("order_date").agg(F.count_distinct("order_id").alias("day_orders"))
    return mix.join(per_day, "order_date").select(
        "order_date",
        "payment_method",
        "orders",
        "revenue",
        (F.col("orders") / F.col("day_orders")).cast("double").alias("share_of_orders"),
    )


def order_type_mix_by_restaurant(fact_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct orders and revenue per known restaurant and order type."""
    mix = fact_orders.groupBy("restaurant_id", "order_type").agg(
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("total_amount")).alias("revenue"),
    )
    return mix.join(
        restaurants.select("restaurant_id", F.col("name").alias("restaurant_name")), "restaurant_id"
    ).select("restaurant_id", "restaurant_name", "order_type", "orders", "revenue")


def issue_rates_by_restaurant(fact_reviews: DataFrame) -> DataFrame:
    """Reviews reporting each issue, and their share, per restaurant."""
    aggs = [F.count(F.lit(1)).alias("reviews")]
    for issue in ISSUES:
        aggs.append(F.count_if(F.coalesce(F.col(f"issue_{issue}"), F.lit(False))).alias(f"{issue}_issues"))
    stats = fact_reviews.groupBy("restaurant_id").agg(*aggs)
    cols = ["restaurant_id", "reviews"]
    for issue in ISSUES:
        cols += [
            F.col(f"{issue}_issues"),
            (F.col(f"{issue}_issues") / F.col("reviews")).cast("double").alias(f"{issue}_rate"),
        ]
    return stats.select(*cols)


def rating_sentiment_crosstab(fact_reviews: DataFrame) -> DataFrame:
    """Labelled reviews per rating and sentiment, with the share within the rating."""
    pairs = fact_reviews.groupBy("rating", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    of_rating = F.sum("reviews").over(Window.partitionBy("rating"))
    return pairs.withColumn("share_of_rating", F.col("reviews") / of_rating)


def top_items_per_restaurant(fact_order_items: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling items of each restaurant by units, ties by item id.

    Lines are summed per name first: the smallest name, which Spark finds by sorting, is
    then taken from a few rows per item.
    """
    per_name = fact_order_items.groupBy("restaurant_id", "item_id", "item_name").agg(
        F.sum("quantity").alias("units"), money_sum(F.col("subtotal")).alias("revenue")
    )
    per_item = per_name.groupBy("restaurant_id", "item_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast(BIG_MONEY).alias("revenue"),
        F.min("item_name").alias("item_name"),
    )
    ranked = top_n(per_item, ["restaurant_id"], [F.col("units").desc(), F.col("item_id").asc()], n)
    return ranked.select("restaurant_id", F.col("rank").cast("int"), "item_id", "item_name", "units", "revenue")


def restaurant_reviews_by_day(fact_reviews: DataFrame) -> DataFrame:
    """Review scorecard per restaurant and UTC review date."""
    return fact_reviews.groupBy("restaurant_id", F.to_date("review_timestamp").alias("review_date")).agg(
        F.count_distinct("review_id").alias("total_reviews"),
        mean_as_double(F.col("rating")).alias("avg_rating"),
        *[F.count_if(F.col("sentiment") == s).alias(f"sentiment_{s}_count") for s in ("positive", "neutral", "negative")],
    )


def normalized_city(city: Column) -> Column:
    """City lower-cased with surrounding white space removed; blank gives null."""
    cleaned = F.lower(F.regexp_replace(city, r"(?U)^\s+|\s+\z", ""))
    return F.when(cleaned != "", cleaned)


def customer_city_sales(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and ordering customers per normalised customer city.

    A house account may hold a large share of all orders; its orders meet the
    customer's city where they are.
    """
    cities = customers.select("customer_id", normalized_city(F.col("city")).alias("city"))
    joined = join_dimension(fact_orders.select("customer_id", "order_id", F.col("total_amount").cast(BIG_MONEY).alias("amount")), cities, "customer_id")
    return joined.groupBy("city").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("amount").cast(BIG_MONEY).alias("revenue"),
    )


def approx_daily_distinct_counts(fact_orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct orders, customers and restaurants per date.

    ``approx_count_distinct`` keeps a fixed-size sketch per group and merges
    sketches across tasks, so no group needs its distinct values in memory.
    """
    return fact_orders.groupBy("order_date").agg(
        F.greatest(F.approx_count_distinct("order_id", relative_sd), F.lit(1)).alias("est_orders"),
        F.greatest(F.approx_count_distinct("customer_id", relative_sd), F.lit(1)).alias("est_customers"),
        F.greatest(F.approx_count_distinct("restaurant_id", relative_sd), F.lit(1)).alias("est_restaurants"),
        money_sum(F.col("total_amount")).alias("total_revenue"),
    )


def approx_order_value_quantiles(fact_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per restaurant.

    ``percentile_approx`` merges fixed-size quantile summaries across tasks;
    an accuracy of 10,000 bounds the rank error at 0.01% of the group.
    """
    return fact_orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("orders_rows"),
        F.percentile_approx("total_amount", 0.5, accuracy).cast(MONEY).alias("median_value"),
        F.percentile_approx("total_amount", 0.9, accuracy).cast(MONEY).alias("p90_value"),
    )


def nest_order_lines(fact_order_items: DataFrame) -> DataFrame:
    """Order documents rebuilt from valid lines: sorted line array, count and total.

    Lines are sorted by the whole struct (nulls first), so the document does
    not depend on the order rows arrive in; repeated lines stay repeated.
    """
    line = F.struct(
        "item_id",
        F.col("item_name").alias("name"),
        F.col("item_category").alias("category"),
        "quantity",
        "unit_price",
        "subtotal",
    )
    return fact_order_items.groupBy("order_id").agg(
        F.sort_array(F.collect_list(line)).alias("lines"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum(F.col("subtotal")).alias("total_amount"),
    )


def explode_order_lines(documents: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_order_lines`: one row per line of each document."""
    return documents.select("order_id", F.inline("lines"))
