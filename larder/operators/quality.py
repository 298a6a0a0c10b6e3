"""Named row rules: keep rows that meet all of them, and count what each drops.

A rule is a name and a boolean ``Column``. A null result counts as a failure,
so a missing value never slips through. ``enforce`` is a single filter on the
conjunction, which Catalyst can push towards the scan; ``rule_report`` computes
every rule's pass count in one aggregation over the candidate rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def holds(rule: Column) -> Column:
    """True only when the rule evaluates to true (null is a failure)."""
    return F.coalesce(rule, F.lit(False))


def all_hold(rules: Rules) -> Column:
    """Conjunction of every rule, null counting as false."""
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & holds(rule)
    return cond


def enforce(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows that meet every rule."""
    return df.filter(all_hold(rules))


def rule_counts(rules: Rules) -> list[Column]:
    """Aggregates that count the rows, those each rule passes and those all rules pass."""
    passed = [F.count_if(holds(rule)).alias(name) for name, rule in rules.items()]
    return [F.count(F.lit(1)).alias("_rows"), *passed, F.count_if(all_hold(rules)).alias("_all")]


def rule_report(df: DataFrame, rules: Rules, dataset: str) -> DataFrame:
    """Rows, passed and failed per rule, plus ``_all`` for kept versus dropped.

    One aggregation produces all counts, so the candidates are scanned once;
    the unpivot happens on a single row.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("passed")) for name in [*rules, "_all"]])
    return df.agg(*rule_counts(rules)).select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.lit(dataset).alias("dataset"), "rule", "rows", "passed", (F.col("rows") - F.col("passed")).alias("failed")
    )
