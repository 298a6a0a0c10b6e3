"""The customer dimension maintained from the change log as a stream.

A base holds the customers as they were before the stream. Each micro-batch then writes
only the customers it changes: the batch's latest change of each, with its log position,
in a folder of its own. Readers take the latest position per customer over the base and
all later batches, so a change older than one already applied never wins, whatever batch
it arrives in. A batch that comes again after a stop replaces its folder, so no change is
lost or applied twice. Once many batches have gathered, the next run starts with a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.dimensions import CUSTOMER_KEY, OP_AFTER_UPDATE, OP_DELETE, OP_INSERT
from larder.schemas import CUSTOMER_COLUMNS
from larder.sources.versions import complete_versions, version_path
from larder.streaming.runner import run_batches

VALUES = [c for c in CUSTOMER_COLUMNS if c not in CUSTOMER_KEY]
#: Log position of a change, its effect and the customer after it; compared in this order.
CHANGE = "start_lsn long, seqval long, operation int, deleted boolean".split(", ")
#: Batches after which a run folds them into a new base.
FOLDED_AFTER = 100


def latest_changes(rows: DataFrame) -> DataFrame:
    """Per customer, the row with the highest log position; null positions are the lowest."""
    names = [column.split()[0] for column in CHANGE]
    return rows.groupBy(*CUSTOMER_KEY).agg(F.max(F.struct(*names, *VALUES)).alias("latest")).select(*CUSTOMER_KEY, "latest.*")


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, int, list[int]]:
    """All rows that count, the first batch after the base, and the batches from there on."""
    first = complete_versions(spark, f"{root}/base")[-1]
    batches = [b for b in complete_versions(spark, f"{root}/changes") if b >= first]
    paths = [version_path(f"{root}/base", first), *[version_path(f"{root}/changes", b) for b in batches]]
    return spark.read.parquet(*paths), first, batches


def _prepare_base(spark: SparkSession, customers: DataFrame, root: str) -> None:
    if not complete_versions(spark, f"{root}/base"):
        unchanged = [F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in CHANGE[:3])]
        rows = customers.select(*CUSTOMER_KEY, *unchanged, F.lit(False).alias("deleted"), *VALUES)
        rows.write.mode("overwrite").parquet(version_path(f"{root}/base", 0))
        return
    rows, _, batches = _stored(spark, root)
    if len(batches) > FOLDED_AFTER:
        latest_changes(rows).write.mode("overwrite").parquet(version_path(f"{root}/base", batches[-1]))


def run_customer_changes(spark: SparkSession, customers: DataFrame, changes: DataFrame, root: str, checkpoint: str) -> None:
    """Apply every available change-log batch to the customers stored at ``root``."""
    _prepare_base(spark, customers, root)
    op = F.col("operation")

    def write(batch: DataFrame, batch_id: int) -> None:
        relevant = batch.where(op.isin(OP_DELETE, OP_INSERT, OP_AFTER_UPDATE)).withColumn("deleted", op == OP_DELETE)
        latest_changes(relevant).write.mode("overwrite").parquet(version_path(f"{root}/changes", batch_id))

    run_batches(changes, write, checkpoint, "customer_changes")


def current_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension after all stored batches."""
    return latest_changes(_stored(spark, root)[0]).where("not deleted").select(*CUSTOMER_COLUMNS)
