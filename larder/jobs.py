"""Jobs over a folder of source extracts: one function per published dataset or report.

Every job takes a ``SparkSession`` and the folder holding the source tables
(``restaurants``, ``menu_items``, ``menu_snapshots``, ``customers``,
``customer_change_log``, ``historical_orders``, ``order_messages``,
``reviews``, ``review_answers``, ``flow_event_log`` as Parquet) and returns a
DataFrame. Jobs that store something take the folder to write to as ``target`` and
return the stored table; a second run on the same folder updates its dimensions and
resumes its streams. Without one, a run gets a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans import facts, ingest, marts, trends
from larder.session import use_utc, work_path
from larder.sources.tables import read_table, store_table


def warehouse(spark: SparkSession, target: str | None) -> str:
    """The folder to store tables in: ``target``, or a new one."""
    use_utc(spark)
    return target or work_path(spark, "warehouse", fresh=True)


# ---------------------------------------------------------------- inputs

def _spread(raw: DataFrame) -> DataFrame:
    """Rows dealt over all cores if they come from fewer files, so that few tasks don't parse all JSON."""
    cores = raw.sparkSession.sparkContext.defaultParallelism
    return raw.repartition(cores) if len(raw.inputFiles()) < cores else raw


def history(spark: SparkSession, root: str) -> DataFrame:
    """Conformed order history with lineage, as landed in bronze."""
    raw = _spread(read_table(spark, root, "historical_orders"))
    return ingest.stamp_lineage(ingest.conform_order_history(raw), "historical_orders")


def live_orders(spark: SparkSession, root: str) -> DataFrame:
    """Decoded live order messages."""
    return ingest.decode_order_messages(_spread(read_table(spark, root, "order_messages", ["value"])))


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze order table as a batch: live orders plus landed history."""
    use_utc(spark)
    return ingest.union_orders(live_orders(spark, root), history(spark, root))


def parsed_orders(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Stored bronze orders with typed lines, so that jobs on both order facts parse the JSON once."""
    return store_table(facts.with_lines(bronze(spark, root)), target, "orders_with_lines")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_orders(bronze(spark, root))


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_order_items(bronze(spark, root))


def silver_reviews(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return facts.fact_reviews(read_table(spark, root, "reviews"), read_table(spark, root, "review_answers"))


# ---------------------------------------------------------------- bronze

def conform_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Exported history in the order schema (UTC times, two-place totals)."""
    use_utc(spark)
    return ingest.conform_order_history(read_table(spark, root, "historical_orders"))


def decode_order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Order rows decoded from the raw topic records, one per record."""
    use_utc(spark)
    return live_orders(spark, root)


def undecodable_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Topic records that cannot become an order, with the first reason."""
    found = ingest.undecodable_messages(read_table(spark, root, "order_messages"))
    return store_table(found, warehouse(spark, target), "undecodable_messages")


def message_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges, gaps and broker times per topic partition."""
    use_utc(spark)
    cols = ["topic", "partition", "offset", "timestamp"]
    return ingest.message_partition_summary(read_table(spark, root, "order_messages", cols))


# ---------------------------------------------------------------- silver

def fact_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid orders with calendar fields and line counts."""
    return store_table(silver_orders(spark, root), warehouse(spark, target), "fact_orders")


def fact_order_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Valid order lines."""
    return store_table(silver_order_items(spark, root), warehouse(spark, target), "fact_order_items")


def fact_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reviews labelled from the stored classifier answers."""
    return store_table(silver_reviews(spark, root), warehouse(spark, target), "fact_reviews")


# ---------------------------------------------------------------- gold

def daily_sales_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sales per order date."""
    target = warehouse(spark, target)
    daily = marts.daily_sales_summary(fact_orders(spark, root, target))
    return store_table(daily, target, "daily_sales_summary", partition_by=["order_date"])


def restaurant_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Review scorecard per restaurant."""
    target = warehouse(spark, target)
    scorecard = marts.restaurant_reviews(fact_reviews(spark, root, target), read_table(spark, root, "restaurants"))
    return store_table(scorecard, target, "restaurant_reviews")


def customer_360(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One profile per customer."""
    target = warehouse(spark, target)
    orders = parsed_orders(spark, root, target)
    profiles = marts.customer_360(
        read_table(spark, root, "customers"),
        read_table(spark, root, "restaurants"),
        store_table(facts.fact_orders(orders), target, "fact_orders"),
        store_table(facts.fact_order_items(orders), target, "fact_order_items"),
        fact_reviews(spark, root, target),
    )
    return store_table(profiles, target, "customer_360")


def favorite_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Each ordering customer's most frequent restaurant name."""
    return marts.favorite_restaurant(silver_orders(spark, root), read_table(spark, root, "restaurants"))


def favorite_item(spark: SparkSession, root: str) -> DataFrame:
    """Each ordering customer's item name with the most units."""
    orders = parsed_orders(spark, root, warehouse(spark, None))
    return marts.favorite_item(facts.fact_orders(orders), facts.fact_order_items(orders))


def loyalty_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime spend, tier and VIP flag for every customer."""
    return marts.loyalty_tiers(silver_orders(spark, root), read_table(spark, root, "customers"))


def restaurant_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per restaurant and order date."""
    return marts.restaurant_daily_sales(silver_orders(spark, root))


def menu_item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every current menu item."""
    return marts.menu_item_sales(silver_order_items(spark, root), read_table(spark, root, "menu_items"))


def category_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per order date and category."""
    return marts.category_daily_sales(silver_order_items(spark, root))


def hourly_order_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per weekday and hour."""
    return marts.hourly_order_heatmap(silver_orders(spark, root))


def payment_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and share per order date and payment method."""
    return marts.payment_mix_daily(fact_orders(spark, root))


def order_type_mix_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per restaurant and order type."""
    return marts.order_type_mix_by_restaurant(silver_orders(spark, root), read_table(spark, root, "restaurants"))


def issue_rates_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts and rates per restaurant."""
    return marts.issue_rates_by_restaurant(silver_reviews(spark, root))


def rating_sentiment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Labelled reviews per rating and sentiment."""
    return marts.rating_sentiment_crosstab(silver_reviews(spark, root))


def top_items_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Five best-selling items per restaurant."""
    return marts.top_items_per_restaurant(silver_order_items(spark, root))


def restaurant_reviews_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Review scorecard per restaurant and review date."""
    return marts.restaurant_reviews_by_day(silver_reviews(spark, root))


def customer_city_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and customers per normalised city."""
    return marts.customer_city_sales(fact_orders(spark, root), read_table(spark, root, "customers"))


def approx_daily_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts per order date."""
    return marts.approx_daily_distinct_counts(silver_orders(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p90 order value per restaurant."""
    return marts.approx_order_value_quantiles(silver_orders(spark, root))


# ---------------------------------------------------------------- reviews

def review_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Classifier request text per review."""
    from larder.plans import reviews

    return reviews.review_prompts(read_table(spark, root, "reviews", ["review_id", "review_text"]))


def parse_review_answers(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every stored classifier answer."""
    from larder.plans import reviews

    return reviews.parse_review_answers(read_table(spark, root, "review_answers"))


def reviews_without_valid_answer(spark: SparkSession, root: str) -> DataFrame:
    """Reviews lost from the review fact, with the reason."""
    from larder.plans import reviews

    use_utc(spark)
    return reviews.reviews_without_valid_answer(read_table(spark, root, "reviews"), read_table(spark, root, "review_answers"))


def review_answer_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Classifier calls and failures per model and answer date."""
    from larder.plans import reviews

    use_utc(spark)
    return reviews.review_answer_retry_stats(read_table(spark, root, "review_answers"))


def quality_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Pass and fail counts of every fact rule."""
    from larder.plans import reviews

    return reviews.quality_rule_report(
        parsed_orders(spark, root, warehouse(spark, None)), read_table(spark, root, "reviews"), read_table(spark, root, "review_answers")
    )


# ---------------------------------------------------------------- monitoring

def profile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order profile per source."""
    from larder.plans import monitor

    return monitor.profile_orders(bronze(spark, root))


def order_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows and amounts per source, status and type."""
    from larder.plans import monitor

    return monitor.order_value_distribution(bronze(spark, root))


def profile_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review profile per rating value."""
    from larder.plans import monitor

    use_utc(spark)
    return monitor.profile_reviews(read_table(spark, root, "reviews"))


def latest_flow_events(spark: SparkSession, root: str) -> DataFrame:
    """Ten newest refresh-log events with planning information."""
    from larder.plans import monitor

    use_utc(spark)
    return monitor.latest_flow_events(read_table(spark, root, "flow_event_log"))


def flow_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refresh-log progress events per dataset and status."""
    from larder.plans import monitor

    use_utc(spark)
    return monitor.flow_status_summary(read_table(spark, root, "flow_event_log"))


def repeated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order ids present more than once in bronze."""
    from larder.plans import monitor

    return monitor.repeated_orders(bronze(spark, root))


def orphan_order_references(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders referring to unknown restaurants or customers."""
    from larder.plans import monitor

    return monitor.orphan_order_references(
        fact_orders(spark, root), read_table(spark, root, "restaurants"), read_table(spark, root, "customers")
    )


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Late live order messages per order date."""
    from larder.plans import monitor

    use_utc(spark)
    return monitor.late_message_report(read_table(spark, root, "order_messages", ["value", "timestamp"]))


def nest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order documents rebuilt from valid order lines."""
    return marts.nest_order_lines(silver_order_items(spark, root))


# ---------------------------------------------------------------- landing and files

def land_source_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land the five extracts in bronze and report rows per table."""
    from larder.plans import landing

    use_utc(spark)
    return landing.land_source_snapshots(spark, root, work_path(spark, "bronze", fresh=True))


def export_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the conformed history as CSV and return it read back as text."""
    from larder.plans import landing

    use_utc(spark)
    path = work_path(spark, "exports", "orders_csv", fresh=True)
    landing.export_orders_csv(ingest.conform_order_history(read_table(spark, root, "historical_orders")), path)
    return landing.read_back_sorted(spark, path, "order_timestamp", "order_id")


def export_reviews_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviews as CSV and return them read back as text."""
    from larder.plans import landing

    use_utc(spark)
    path = work_path(spark, "exports", "reviews_csv", fresh=True)
    landing.export_reviews_csv(read_table(spark, root, "reviews"), path)
    return landing.read_back_sorted(spark, path, "review_timestamp", "review_id")


# ---------------------------------------------------------------- dimensions and change data

def _landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return ingest.stamp_lineage(read_table(spark, root, name), name)


def upsert_dim_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Customer dimension after upserting the landed snapshot."""
    from larder.plans import dimensions

    target = warehouse(spark, target)
    return dimensions.upsert_dimension(spark, _landed(spark, root, "customers"), f"{target}/dim_customers", ["customer_id"])


def upsert_dim_restaurants(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Restaurant dimension after upserting the landed snapshot."""
    from larder.plans import dimensions

    target = warehouse(spark, target)
    return dimensions.upsert_dimension(spark, _landed(spark, root, "restaurants"), f"{target}/dim_restaurants", ["restaurant_id"])


def upsert_dim_menu_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Menu dimension after upserting each extract in date order, current last."""
    from larder.plans import dimensions
    from larder.schemas import MENU_KEY

    menu = dimensions.menu_dimension(read_table(spark, root, "menu_snapshots"), read_table(spark, root, "menu_items"))
    return dimensions.upsert_dimension(spark, menu, f"{warehouse(spark, target)}/dim_menu_items", MENU_KEY)


def diff_menu_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes from the last menu extract to the current menu."""
    from larder.plans import dimensions

    return dimensions.diff_menu(read_table(spark, root, "menu_snapshots"), read_table(spark, root, "menu_items"))


def menu_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price of each menu item in every extract."""
    from larder.plans import dimensions

    return dimensions.menu_price_history(read_table(spark, root, "menu_snapshots"), read_table(spark, root, "menu_items"))


def apply_customer_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Customers after applying the captured changes."""
    from larder.plans import dimensions

    applied = dimensions.apply_customer_changes(
        read_table(spark, root, "customers"), read_table(spark, root, "customer_change_log")
    )
    return store_table(applied, warehouse(spark, target), "customers_current")


def merge_customer_change_logs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The new capture instance completed with the old one's missing rows."""
    from larder.plans import dimensions

    merged = dimensions.merge_customer_change_logs(read_table(spark, root, "customer_change_log"))
    return store_table(merged, warehouse(spark, target), "customer_change_log")


# ---------------------------------------------------------------- streaming

def _run_bronze(spark: SparkSession, root: str, base: str) -> str:
    from larder.streaming import orders
    from larder.streaming.runner import stream_glob, topic_records

    orders.land_unseen_history(spark, history(spark, root), f"{base}/history")
    live = topic_records(spark, files=stream_glob(root, "order_messages"))
    target = f"{base}/orders"
    orders.run_bronze_orders(spark, live, f"{base}/history", target, f"{base}/_checkpoints/orders")
    return target


def bronze_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The bronze order table built by the two order streams."""
    base = f"{warehouse(spark, target)}/streams"
    return spark.read.parquet(_run_bronze(spark, root, base))


def land_unseen_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows appended to an empty streamed-history folder by a first landing."""
    from larder.streaming import orders

    base = f"{warehouse(spark, target)}/streams"
    return orders.land_unseen_history(spark, ingest.conform_order_history(read_table(spark, root, "historical_orders")), f"{base}/history")


def stream_fact_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The order fact built incrementally from the bronze order stream."""
    from larder.streaming import orders

    base = f"{warehouse(spark, target)}/streams"
    bronze_path = _run_bronze(spark, root, base)
    orders.run_fact_orders(spark, bronze_path, f"{base}/fact_orders", f"{base}/_checkpoints/fact_orders")
    return spark.read.parquet(f"{base}/fact_orders")


def stream_fact_order_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The order-line fact built incrementally from the bronze order stream."""
    from larder.streaming import orders

    base = f"{warehouse(spark, target)}/streams"
    bronze_path = _run_bronze(spark, root, base)
    orders.run_fact_order_items(spark, bronze_path, f"{base}/fact_order_items", f"{base}/_checkpoints/fact_order_items")
    return spark.read.parquet(f"{base}/fact_order_items")


def stream_fact_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The review fact built incrementally from the review stream."""
    from larder.streaming import orders
    from larder.streaming.runner import stream_glob, table_stream

    base = f"{warehouse(spark, target)}/streams"
    schema = read_table(spark, root, "reviews").schema
    reviews = table_stream(spark, stream_glob(root, "reviews"), schema)
    orders.run_fact_reviews(
        spark, reviews, read_table(spark, root, "review_answers"), f"{base}/fact_reviews", f"{base}/_checkpoints/fact_reviews"
    )
    return spark.read.parquet(f"{base}/fact_reviews")


def stream_quality_rule_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pass and fail counts of every fact rule, gathered while the three facts are built as streams."""
    from larder.streaming import quality
    from larder.streaming.runner import stream_glob, table_stream

    base = f"{warehouse(spark, target)}/streams"
    bronze_path = _run_bronze(spark, root, base)
    answers = read_table(spark, root, "review_answers")
    of_orders = [
        quality.CheckedFact("fact_orders", facts.order_candidates, facts.fact_order_rules(), f"{base}/checked"),
        quality.CheckedFact("fact_order_items", facts.order_line_candidates, facts.fact_order_item_rules(), f"{base}/checked"),
    ]
    of_reviews = [quality.CheckedFact("fact_reviews", lambda r: facts.review_candidates(r, answers), facts.fact_review_rules(), f"{base}/checked")]
    orders = facts.with_lines(table_stream(spark, bronze_path, spark.read.parquet(bronze_path).schema))
    quality.run_checked(orders, of_orders, f"{base}/_checkpoints/checked_orders", "checked_orders")
    reviews = table_stream(spark, stream_glob(root, "reviews"), read_table(spark, root, "reviews").schema)
    quality.run_checked(reviews, of_reviews, f"{base}/_checkpoints/checked_reviews", "checked_reviews")
    return quality.streamed_rule_report(spark, of_orders + of_reviews)


def stream_current_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One current row per order, from live messages and history as streams."""
    from larder.streaming import current
    from larder.streaming.runner import stream_glob, table_stream, topic_records

    base = f"{warehouse(spark, target)}/streams"
    live = topic_records(spark, files=stream_glob(root, "order_messages"))
    landed = table_stream(spark, stream_glob(root, "historical_orders"), read_table(spark, root, "historical_orders").schema)
    return current.run_current_orders(spark, live, landed, f"{base}/current_orders", f"{base}/_checkpoints/current_orders")


def stream_restaurant_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The review scorecard, from reviews and classifier answers as streams that arrive in any order."""
    from larder.streaming import current
    from larder.streaming.runner import stream_glob, table_stream

    base = f"{warehouse(spark, target)}/streams"
    reviews, answers = (table_stream(spark, stream_glob(root, name), read_table(spark, root, name).schema) for name in ("reviews", "review_answers"))
    scorecard = current.run_review_scorecard(
        spark, reviews, answers, read_table(spark, root, "restaurants"), f"{base}/answered_reviews", f"{base}/_checkpoints/answered_reviews"
    )
    return store_table(scorecard, base, "restaurant_reviews")


def stream_customer_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The customer dimension after streaming the whole change log into it."""
    from larder.streaming import customers
    from larder.streaming.runner import stream_glob, table_stream

    base = f"{warehouse(spark, target)}/streams"
    schema = read_table(spark, root, "customer_change_log").schema
    changes = table_stream(spark, stream_glob(root, "customer_change_log"), schema)
    customers.run_customer_changes(
        spark, read_table(spark, root, "customers"), changes, f"{base}/customer_state", f"{base}/_checkpoints/customers"
    )
    return store_table(customers.current_dimension(spark, f"{base}/customer_state"), base, "dim_customers_streamed")


def incremental_daily_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily sales refreshed as orders arrive: landed history first, then live orders."""
    from larder.plans import incremental
    from pyspark.sql import functions as F

    base = f"{warehouse(spark, target)}/incremental"
    b = bronze(spark, root)
    landed = b.filter(F.col("_source_table") == "historical_orders")
    live = b.filter(F.col("_source_table").isNull())
    for batch, arrived in enumerate((landed, live)):
        incremental.refresh_daily_sales(spark, facts.fact_orders(arrived), batch, f"{base}/order_batches", f"{base}/daily_sales")
    return incremental.read_daily_sales(spark, f"{base}/daily_sales")


def stream_daily_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily sales kept current while the bronze orders stream in."""
    from larder.plans import incremental
    from larder.streaming.runner import table_stream

    base = f"{warehouse(spark, target)}/streams"
    path = _run_bronze(spark, root, base)
    orders = table_stream(spark, path, spark.read.parquet(path).schema)
    incremental.stream_daily_sales(orders, f"{base}/order_batches", f"{base}/daily_sales", f"{base}/_checkpoints/daily_sales")
    return incremental.read_daily_sales(spark, f"{base}/daily_sales")


# ---------------------------------------------------------------- text models

def classify_review_sentiment(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Train, store and apply the text model for review sentiment."""
    from larder.plans import textmodels

    target = warehouse(spark, target)
    model = textmodels.fit_sentiment(fact_reviews(spark, root, target))
    model.write().overwrite().save(f"{target}/models/review_sentiment")
    predicted = textmodels.predict_sentiment(model, read_table(spark, root, "reviews", ["review_id", "review_text"]))
    return store_table(predicted, target, "review_sentiment")


def classify_review_issues(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Train, store and apply the text models for the four issue flags."""
    from larder.plans import textmodels
    from larder.schemas import ISSUES

    target = warehouse(spark, target)
    fact = fact_reviews(spark, root, target)
    models = {}
    for issue in ISSUES:
        models[issue] = textmodels.fit_issue(fact, issue)
        models[issue].write().overwrite().save(f"{target}/models/review_issues/{issue}")
    predicted = textmodels.predict_issues(models, read_table(spark, root, "reviews", ["review_id", "review_text"]))
    return store_table(predicted, target, "review_issues")


def refresh_all(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh every table from landing to gold; rows per table written."""
    from larder.plans import refresh

    return refresh.refresh_all(spark, root, warehouse(spark, target))


def publish_catalog_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every table of the three layers under its catalog name; layer tag and rows per table."""
    from larder.plans import catalog

    return catalog.publish_catalog_tables(spark, root, warehouse(spark, target))


# ---------------------------------------------------------------- trends

def menu_item_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per menu item and order date."""
    return trends.menu_item_daily_sales(silver_order_items(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers who keep ordering, per month of first order."""
    return trends.customer_cohort_retention(silver_orders(spark, root))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer with its period of validity."""
    use_utc(spark)
    return trends.customer_history(read_table(spark, root, "customers"), read_table(spark, root, "customer_change_log"))


def item_review_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and complaints per menu item."""
    return trends.item_review_scorecard(silver_order_items(spark, root), silver_reviews(spark, root))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items ordered together, with their lift."""
    return trends.items_bought_together(fact_order_items(spark, root))

def trailing_sales_activity(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Orders, customers, revenue and median order value over the last 7, 28 and 91 days of every date."""
    from larder.plans import activity

    target = warehouse(spark, target)
    activity.add_orders(spark, fact_orders(spark, root, target), f"{target}/activity", version=1)
    return activity.trailing_activity(spark, f"{target}/activity")
