"""Facts built as streams, with counts of what every rule passes and drops.

A micro-batch writes its valid rows and its counts into folders of its own. The counts are
observed while the rows are written, so candidates are read once. A batch that comes again
after a stop replaces its folders, so nothing is missing or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import Rules, enforce, rule_counts
from larder.streaming.runner import run_batches

COUNTS = "dataset string, rule string, rows bigint, passed bigint, failed bigint"


class CheckedFact:
    """A fact ``name`` under ``folder``: its candidates, made from source rows, that meet all ``rules``."""

    def __init__(self, name: str, candidates: Callable[[DataFrame], DataFrame], rules: Rules, folder: str):
        self.name, self.candidates, self.rules = name, candidates, rules
        self.rows, self.counts = f"{folder}/{name}", f"{folder}/_rule_counts/{name}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the valid rows of a batch and the counts of its candidates."""
        seen = Observation()
        observed = self.candidates(batch).observe(seen, *rule_counts(self.rules))
        enforce(observed, self.rules).write.mode("overwrite").parquet(f"{self.rows}/batch={batch_id}")
        rows = seen.get["_rows"]
        counts = [(self.name, rule, rows, seen.get[rule], rows - seen.get[rule]) for rule in [*self.rules, "_all"]]
        stored = batch.sparkSession.createDataFrame(counts, COUNTS).coalesce(1)
        stored.write.mode("overwrite").parquet(f"{self.counts}/batch={batch_id}")


def run_checked(stream: DataFrame, checked: list[CheckedFact], checkpoint: str, name: str) -> None:
    """Build facts from every new row of ``stream``; a batch is kept while several facts read it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist() if len(checked) > 1 else batch
        try:
            for fact in checked:
                fact.write(rows, batch_id)
        finally:
            if len(checked) > 1:
                rows.unpersist()

    run_batches(stream, write, checkpoint, name)


def streamed_rule_report(spark: SparkSession, checked: list[CheckedFact]) -> DataFrame:
    """Counts per fact and rule, summed over all batches."""
    counts = spark.read.schema(f"{COUNTS}, batch long").parquet(*[f"{fact.counts}/batch=*" for fact in checked])
    return counts.groupBy("dataset", "rule").agg(*[F.sum(name).alias(name) for name in ("rows", "passed", "failed")])
