"""Classifier answers, review labels and the text models."""

from pyspark.sql import functions as F

from larder.plans import facts, reviews, textmodels

ANSWER = ('{"sentiment": "%s", "issue_delivery": %s, "issue_delivery_reason": "", "issue_food_quality": false, '
          '"issue_food_quality_reason": "", "issue_pricing": "true", "issue_pricing_reason": "costly", '
          '"issue_portion_size": false, "issue_portion_size_reason": ""}')


def review_rows(spark, rows):
    return spark.createDataFrame(
        [(rid, "O1", "C1", "R1", text, rating, None) for rid, text, rating in rows],
        "review_id string, order_id string, customer_id string, restaurant_id string, review_text string, rating int, review_timestamp timestamp",
    )


def answer_rows(spark, rows):
    return spark.createDataFrame(
        [(rid, attempt, None, "m", text) for rid, attempt, text in rows],
        "review_id string, attempt int, answered_at timestamp, model string, analysis_json string",
    )


def test_answer_forms_and_drop_reasons(spark):
    revs = review_rows(spark, [("R1", "ok", 5), ("R2", "ok", 5), ("R3", "ok", 5), ("R4", "ok", 0), ("R5", "ok", 6),
                               ("R6", "ok", 4), ("R7", "ok", 3), ("R8", "ok", 2)])
    ans = answer_rows(spark, [
        ("R1", 1, None), ("R1", 2, ANSWER % ("positive", "false")),
        ("R2", 1, "```json\n" + ANSWER % ("positive", "false") + "\n```"),
        ("R3", 1, ANSWER % ("Positive", "false")),
        ("R4", 1, ANSWER % ("negative", "true")),
        ("R5", 1, ANSWER % ("neutral", '"maybe"')),
        ("R6", 1, "Here is the analysis: " + ANSWER % ("positive", "false")),
        ("R8", 1, ANSWER % ("positive", "false")), ("R8", 2, '{"sentiment": "neg'),
    ])
    kept = {r.review_id: r for r in facts.fact_reviews(revs, ans).collect()}
    assert set(kept) == {"R1", "R5"}
    assert kept["R5"].issue_delivery is None and kept["R5"].issue_pricing is True
    assert kept["R1"].issue_pricing_reason == "costly"
    lost = {r.review_id: (r.reason, r.attempts) for r in reviews.reviews_without_valid_answer(revs, ans).collect()}
    assert lost == {"R2": ("not_json", 1), "R3": ("bad_sentiment", 1), "R4": ("bad_rating", 1),
                    "R6": ("not_json", 1), "R7": ("no_answer", 0), "R8": ("not_json", 2)}


def test_prompt_keeps_text_and_nulls(spark):
    # Review texts below are made up for the test.
    revs = review_rows(spark, [("A", "  Cold FOOD \n", 1), ("B", "", 2), ("C", None, 3)])
    got = {r.review_id: r.prompt for r in reviews.review_prompts(revs).collect()}
    prefix = reviews.REVIEW_INSTRUCTIONS + reviews.REVIEW_TEXT_LABEL
    assert got == {"A": prefix + "  Cold FOOD \n", "B": prefix, "C": None}
    assert "rating" not in prefix.lower().replace("rate", "")


def test_text_model_ignores_case_and_blanks(spark):
    # Review texts below are made up for the test.
    good = ["Loved the dal, will order again", "Everything was fresh", "Delicious and hot"]
    bad = ["Cold food and late delivery", "Really disappointed, overpriced", "Portion was tiny"]
    rows, ans = [], []
    for i in range(40):
        pos = i % 2 == 0
        text = (good if pos else bad)[i % 3]
        rid = f"R{i:03d}1"
        rows.append((rid, text, 5 if pos else 1))
        ans.append((rid, 1, ANSWER % ("positive" if pos else "negative", "false")))
    fact = facts.fact_reviews(review_rows(spark, rows), answer_rows(spark, ans))
    model = textmodels.fit_sentiment(fact)
    probe = review_rows(spark, [("X1", "Cold food and late delivery", 1), ("X2", "  COLD FOOD AND LATE DELIVERY \n", 1),
                                ("X3", "", 1), ("X4", None, 1)])
    got = {r.review_id: r.predicted_sentiment for r in textmodels.predict_sentiment(model, probe).collect()}
    assert set(got) == {"X1", "X2"} and got["X1"] == got["X2"] == "negative"


def test_model_calls_store_one_answer_per_review_and_survive_failures(spark):
    # The backends below are made up for the test: one echoes a fixed answer, one always fails.
    revs = review_rows(spark, [("A", "great", 5), ("B", "late", 1), ("C", None, 2)])
    prompts = reviews.review_prompts(revs)
    fixed = ANSWER % ("positive", "false")
    answered = reviews.classify_reviews(prompts, lambda s: s.map(lambda _: fixed), model="stub", attempt=1).collect()
    assert sorted((r.review_id, r.attempt, r.analysis_json) for r in answered) == [("A", 1, fixed), ("B", 1, fixed)]

    def failing(_):
        raise RuntimeError("endpoint unavailable")

    failed = reviews.classify_reviews(prompts, failing, model="stub", attempt=2).collect()
    assert sorted((r.review_id, r.analysis_json) for r in failed) == [("A", None), ("B", None)]

    def failing_for_one(batch):
        if batch.str.endswith("late").any():
            raise RuntimeError("prompt refused")
        return batch.map(lambda _: fixed)

    partly = reviews.classify_reviews(prompts.coalesce(1), failing_for_one, model="stub", attempt=3).collect()
    assert sorted((r.review_id, r.analysis_json) for r in partly) == [("A", fixed), ("B", None)]
