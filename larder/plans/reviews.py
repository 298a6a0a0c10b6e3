"""Review classification: prompts, stored answers and what they lose.

The classifier is an external model. Its requests are built here, its raw
answers are stored per review and attempt, and these plans turn stored answers
into typed labels and report where answers fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.answers import answer_columns, parse_answer, usable_sentiment
from larder.functions.jsontext import is_json_object
from larder.operators.quality import rule_report
from larder.plans import facts

# Instruction sent before every review text. The model sees the text only,
# never the rating.
REVIEW_INSTRUCTIONS = (
    "You label restaurant reviews. Reply with one bare JSON object and nothing else: "
    "no code fences, no prose. Use exactly these keys. "
    '"sentiment": one of "positive", "neutral" or "negative". '
    "For each issue in delivery, food_quality, pricing and portion_size: "
    '"issue_<issue>": true when the review complains about it, otherwise false, and '
    '"issue_<issue>_reason": a short reason quoting the review when the flag is true, '
    'or "" when it is false.\n'
)
REVIEW_TEXT_LABEL = "Review text: "


def review_prompts(reviews: DataFrame) -> DataFrame:
    """The classifier request per review: instructions, then the unchanged text."""
    prompt = F.concat(F.lit(REVIEW_INSTRUCTIONS + REVIEW_TEXT_LABEL), F.col("review_text"))
    return reviews.select("review_id", prompt.alias("prompt"))


def distinct_answers(answers: DataFrame) -> DataFrame:
    """One stored answer per ``(review_id, attempt)``; repeated rows are copies."""
    return answers.dropDuplicates(["review_id", "attempt"])


def parse_review_answers(answers: DataFrame) -> DataFrame:
    """Typed sentiment, flags and reasons of every stored answer, and whether it is usable."""
    parsed = parse_answer(F.col("analysis_json"))
    return (
        distinct_answers(answers)
        .select("review_id", "attempt", *answer_columns(parsed))
        .withColumn("usable", usable_sentiment(F.col("sentiment")))
    )


def reviews_without_valid_answer(reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Reviews dropped from the review fact, with the first reason that applies."""
    labelled = facts.label_reviews(reviews, answers)
    reason = (
        F.when(F.col("analysis_json").isNull(), F.lit("no_answer"))
        .when(~is_json_object(F.col("analysis_json")), F.lit("not_json"))
        .when(~usable_sentiment(F.col("sentiment")), F.lit("bad_sentiment"))
        .when(~F.coalesce(F.col("rating") > 0, F.lit(False)), F.lit("bad_rating"))
    )
    dropped = labelled.select("review_id", reason.alias("reason"), "rating").filter(F.col("reason").isNotNull())
    attempts = answers.groupBy("review_id").agg(F.count_distinct("attempt").alias("attempts"))
    return dropped.join(attempts, "review_id", "left").select(
        "review_id", "reason", "rating", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts")
    )


def review_answer_retry_stats(answers: DataFrame) -> DataFrame:
    """Calls, retries, null and unusable answers and reviews per model and answer date."""
    calls = distinct_answers(answers)
    parsed = parse_answer(F.col("analysis_json"))
    usable = usable_sentiment(parsed["sentiment"])
    return calls.groupBy("model", F.to_date("answered_at").alias("answer_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(F.col("analysis_json").isNull()).alias("null_answers"),
        F.count_if(~usable).alias("unusable"),
        F.count_distinct("review_id").alias("reviews"),
    )


def quality_rule_report(orders: DataFrame, reviews: DataFrame, answers: DataFrame) -> DataFrame:
    """Pass and fail counts of every fact rule, plus kept and dropped totals."""
    return (
        rule_report(facts.order_candidates(orders), facts.fact_order_rules(), "fact_orders")
        .unionByName(rule_report(facts.order_line_candidates(orders), facts.fact_order_item_rules(), "fact_order_items"))
        .unionByName(rule_report(facts.review_candidates(reviews, answers), facts.fact_review_rules(), "fact_reviews"))
    )


ANSWER_LOG_SCHEMA = "review_id string, attempt int, answered_at timestamp, model string, analysis_json string"


def classify_reviews(prompts: DataFrame, backend, model: str, attempt: int = 1) -> DataFrame:
    """Send each prompt to a model and return its raw answer per review and attempt.

    ``backend`` takes a pandas Series of prompts and returns a Series of answer
    texts of the same length; it runs once per Arrow batch inside the tasks, so
    a client can be created per partition and calls are spread over the
    cluster. If the call for a batch fails, its prompts are sent one by one;
    those that fail again are logged and get null answers, which later attempts can retry. Store the result before using it: Spark may evaluate
    a plan more than once, and each evaluation would call the model again.
    """
    import logging

    import pandas as pd

    def one(prompt: str) -> str | None:
        try:
            return pd.Series(backend(pd.Series([prompt]))).iloc[0]
        except Exception:
            logging.getLogger("larder.reviews").exception("A model call failed")
            return None

    def call(batches):
        for pdf in batches:
            try:
                answers = pd.Series(backend(pdf["prompt"])).reset_index(drop=True)
            except Exception:
                answers = pd.Series([one(prompt) for prompt in pdf["prompt"]], dtype="object")
            yield pd.DataFrame(
                {
                    "review_id": pdf["review_id"].reset_index(drop=True),
                    "attempt": attempt,
                    "answered_at": pd.Timestamp.now(tz="UTC"),
                    "model": model,
                    "analysis_json": answers,
                }
            )

    return prompts.filter(F.col("prompt").isNotNull()).mapInPandas(call, ANSWER_LOG_SCHEMA)
