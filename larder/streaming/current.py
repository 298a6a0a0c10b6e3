"""Tables with one current row per order or review, kept while their sources stream in.

Both are keyed tables. Each micro-batch stores its rows in a folder of its own, and at the
end of a run one update merges all that arrived, so the table is rewritten once however many
batches there were. What wins does not depend on when it arrives, so batch sizes and the
order of arrival change nothing. A batch that comes again after a stop replaces its folder,
and rows that a stopped run left unmerged are merged by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import enforce
from larder.plans import facts, ingest, marts
from larder.sources.keyed import KeyedTable
from larder.sources.versions import complete_versions, version_path
from larder.streaming.runner import run_batches

#: Where a live message stands in the order topic; history rows have no place.
PLACE = ["broker_time", "topic", "partition", "offset"]


def _run(stream: DataFrame, table: KeyedTable, empty: DataFrame, merge, checkpoint: str, name: str) -> None:
    if not table.exists():
        table.create(empty)
    arrived = f"{table.root}/arrived"
    run_batches(stream, lambda batch, batch_id: batch.write.mode("overwrite").parquet(version_path(arrived, batch_id)), checkpoint, name)
    # Version n of the table holds the batches before n.
    waiting = [batch_id for batch_id in complete_versions(table.spark, arrived) if batch_id >= table.version()]
    if waiting:
        rows = table.spark.read.schema(stream.schema).parquet(*[version_path(arrived, batch_id) for batch_id in waiting])
        table.update(rows, merge, version=waiting[-1] + 1)


def order_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Valid order rows of both sources, with ``source`` and the place of live ones."""
    places = records.withColumnRenamed("timestamp", "broker_time")
    live = ingest.decode_order_messages(places, keep=PLACE).withColumn("source", F.lit("live"))
    landed = ingest.conform_order_history(history).withColumn("source", F.lit("history"))
    both = live.unionByName(landed, allowMissingColumns=True)
    return enforce(facts.order_candidates(both, keep=["source", *PLACE]), facts.fact_order_rules())


def current_orders(versions: DataFrame) -> DataFrame:
    """Per order id, the history row, or without one the last live message; and how many versions there are."""
    values = [c for c in versions.columns if c not in ("order_id", "versions", *PLACE)]
    best = F.max(F.struct((F.col("source") == "history").alias("final"), *PLACE, *values)).alias("best")
    merged = versions.groupBy("order_id").agg(best, F.sum("versions").alias("versions"))
    return merged.select("order_id", *[F.col(f"best.{c}").alias(c) for c in (*values, *PLACE)], "versions")


def run_current_orders(spark: SparkSession, records: DataFrame, history: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Take in all new messages and history rows, and return the current orders."""
    stream = order_versions(records, history).withColumn("versions", F.lit(1).cast("long"))
    table = KeyedTable(spark, root, ["order_id"])
    # The columns of the merged table, from streams' schemas alone.
    empty = current_orders(spark.createDataFrame([], stream.schema))
    columns = empty.columns
    _run(stream, table, empty, lambda rows, new: current_orders(rows.unionByName(new.select(*columns))), checkpoint, "current_orders")
    return table.read().drop(*PLACE)


REVIEW = ["order_id", "customer_id", "restaurant_id", "rating", "review_text", "review_timestamp"]


def _arrivals(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Reviews and usable answers as rows of one kind, with what the other side brings left null."""
    told = answers.where("analysis_json is not null").select("review_id", F.struct((-F.col("attempt")).alias("rank"), "analysis_json").alias("answer"))
    return reviews.select("review_id", F.struct(*REVIEW).alias("review")).unionByName(told, allowMissingColumns=True)


def _matched(arrived: DataFrame) -> DataFrame:
    """Per review id, the review and the answer of its highest attempt, as far as they have arrived."""
    return arrived.groupBy("review_id").agg(F.max("review").alias("review"), F.min("answer").alias("answer"))


def run_review_scorecard(
    spark: SparkSession, reviews: DataFrame, answers: DataFrame, restaurants: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Take in all new reviews and answers, and return the scorecard with the reviews that still wait for an answer."""
    stream = _arrivals(reviews, answers)
    table = KeyedTable(spark, root, ["review_id"])
    empty = spark.createDataFrame([], stream.schema)
    _run(stream, table, empty, lambda rows, new: _matched(rows.unionByName(new)), checkpoint, "review_scorecard")
    known = table.read().where("review is not null").select("review_id", "review.*", "answer.analysis_json")
    waiting = known.where("analysis_json is null").groupBy("restaurant_id").agg(F.count("*").alias("waiting_reviews"))
    scorecard = marts.restaurant_reviews(enforce(facts.with_answer_fields(known), facts.fact_review_rules()), restaurants)
    return scorecard.join(waiting, "restaurant_id", "left").fillna(0, ["waiting_reviews"])
