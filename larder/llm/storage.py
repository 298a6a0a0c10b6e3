"""Intermediate tables that survive lost executors.

A result that several later jobs read is written once to the session's shared
folder and read back, so a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import work_path


def stored(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and return the stored table.

    Without ``compression`` the session's setting holds.
    """
    spark = frame.sparkSession
    path = work_path(spark, "llm", name, fresh=True)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
