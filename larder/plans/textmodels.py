"""Learning review sentiment and issue flags from review texts.

The stored classifier answers (through the review fact) are the labels; the
review text is the only input. Features are hashed unigrams and bigrams of
lower-cased word tokens, so case and surrounding blanks never change a
prediction and no vocabulary has to be collected. Models are Spark ML logistic
regressions, trained with distributed tree aggregation, and are saved so that
predictions can be repeated without retraining.

Reviews whose id ends in ``0`` are held out of training for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.schemas import ISSUES

FEATURE_BITS = 15


def has_text(text: Column) -> Column:
    """Reviews with a non-empty text get predictions."""
    return F.coalesce(F.length(text) > 0, F.lit(False))


def held_out(review_id: Column) -> Column:
    """Reviews kept out of training for evaluation."""
    return review_id.endswith("0")


def _feature_stages() -> list:
    return [
        RegexTokenizer(inputCol="review_text", outputCol="__tokens", pattern=r"(?U)\W+", toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="__tokens", outputCol="__bigrams"),
        HashingTF(inputCol="__tokens", outputCol="__uni", numFeatures=1 << FEATURE_BITS),
        HashingTF(inputCol="__bigrams", outputCol="__bi", numFeatures=1 << FEATURE_BITS),
        VectorAssembler(inputCols=["__uni", "__bi"], outputCol="features"),
    ]


def training_rows(fact_reviews: DataFrame) -> DataFrame:
    """Labelled reviews with text, minus the held-out ones."""
    return fact_reviews.filter(has_text(F.col("review_text")) & ~held_out(F.col("review_id")))


def fit_sentiment(fact_reviews: DataFrame) -> PipelineModel:
    """Multinomial logistic regression from text to sentiment label."""
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, maxIter=25, family="multinomial")
    rows = training_rows(fact_reviews)
    indexer_model = indexer.fit(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer_model.labels)
    pipeline = Pipeline(stages=[*_feature_stages(), lr, back])
    return pipeline.fit(indexer_model.transform(rows))


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Predicted sentiment for every review with text."""
    rows = reviews.filter(has_text(F.col("review_text"))).select("review_id", "review_text")
    return model.transform(rows).select("review_id", "predicted_sentiment")


def fit_issue(fact_reviews: DataFrame, issue: str) -> PipelineModel:
    """Binary logistic regression from text to one issue flag; null flags are unlabelled."""
    flag = f"issue_{issue}"
    rows = training_rows(fact_reviews).filter(F.col(flag).isNotNull()).withColumn("label", F.col(flag).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25)
    return Pipeline(stages=[*_feature_stages(), lr]).fit(rows)


def predict_issues(models: dict[str, PipelineModel], reviews: DataFrame) -> DataFrame:
    """Four predicted issue flags for every review with text."""
    out = reviews.filter(has_text(F.col("review_text"))).select("review_id", "review_text")
    for issue in ISSUES:
        scored = models[issue].transform(out)
        out = scored.select(
            *[c for c in out.columns], (F.col("prediction") == 1.0).alias(f"pred_{issue}")
        )
    return out.select("review_id", *[f"pred_{issue}" for issue in ISSUES])
