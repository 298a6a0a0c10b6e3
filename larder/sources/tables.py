"""Reading and writing stored tables.

Source extracts are Parquet files named after their table under one folder.
Readers select only the columns a job needs so that the scan is pruned; writers
replace a table's contents or append to it, optionally partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Batch scan of a stored table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Store ``df`` as Parquet at ``path``, replacing or appending."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace table ``name`` under ``folder`` with ``df`` and return the stored table."""
    path = f"{folder.rstrip('/')}/{name}"
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
