"""Reading the review classifier's JSON answers.

An answer counts only when it is a bare JSON object: fenced code blocks, prose
before the object and cut-off text all give null fields. Flags accept JSON
booleans and the texts 'true'/'false'; any other value is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.jsontext import whole_json
from larder.schemas import CLASSIFIER_ANSWER, ISSUES, SENTIMENTS


def parse_answer(text: Column) -> Column:
    """The answer as a struct of text fields; all null unless a bare object."""
    return whole_json(text, CLASSIFIER_ANSWER)


def text_flag(text: Column) -> Column:
    """'true'/'false' (from JSON booleans or strings) to a boolean, else null."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def usable_sentiment(sentiment: Column) -> Column:
    """True only for an exact positive, neutral or negative label."""
    return F.coalesce(sentiment.isin(*SENTIMENTS), F.lit(False))


def answer_columns(answer: Column) -> list[Column]:
    """Typed sentiment, flags and reasons from a parsed answer struct."""
    cols = [answer["sentiment"].alias("sentiment")]
    for issue in ISSUES:
        cols.append(text_flag(answer[f"issue_{issue}"]).alias(f"issue_{issue}"))
        cols.append(answer[f"issue_{issue}_reason"].alias(f"issue_{issue}_reason"))
    return cols
