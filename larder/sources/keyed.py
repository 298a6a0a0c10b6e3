"""Tables that are updated by key, rewriting only the parts that an update touches.

Rows lie in buckets by a hash of their key. A version of the table is a short list that
says which load wrote the current files of each bucket. An update reads and rewrites the
buckets that hold its keys, then writes the next list. Readers follow the newest complete
list, so a stopped update leaves the table as it was, and an update that is repeated
under its version number replaces its own files and changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.versions import complete_versions, folder_names, path_exists, version_path

LIST = "bucket int, written long, columns string"


class KeyedTable:
    """The table at ``root`` with one row per ``keys``; ``buckets`` counts only when the table is made."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 16):
        self.spark, self.root, self.keys, self.buckets = spark, root, list(keys), buckets

    def _list(self, before: int | None = None) -> tuple[int, dict[int, int | None], T.StructType] | None:
        found = [v for v in complete_versions(self.spark, f"{self.root}/versions") if before is None or v < before]
        if not found:
            return None
        # One row per bucket.
        rows = self.spark.read.schema(LIST).parquet(version_path(f"{self.root}/versions", found[-1])).collect()
        return found[-1], {r.bucket: r.written for r in rows}, T.StructType.fromJson(json.loads(rows[0].columns))

    def exists(self) -> bool:
        return self._list() is not None

    def version(self) -> int:
        """Number of the newest complete version."""
        return self._list()[0]

    def _rows(self, written: dict[int, int | None], schema: T.StructType) -> DataFrame:
        paths = [f"{version_path(f'{self.root}/data', v)}/_bucket={b}" for b, v in sorted(written.items()) if v is not None]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """All rows of the newest complete version."""
        _, written, schema = self._list()
        return self._rows(written, schema)

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def _write(self, rows: DataFrame, version: int, written: dict[int, int | None], touched: Sequence[int]) -> None:
        path = version_path(f"{self.root}/data", version)
        placed = rows.withColumn("_bucket", self._bucket(len(written))).hint("rebalance", F.col("_bucket"))
        placed.write.mode("overwrite").partitionBy("_bucket").parquet(path)
        filled = {int(name.partition("=")[2]) for name in folder_names(self.spark, path) if name.startswith("_bucket=")}
        now = written | {b: version if b in filled else None for b in touched}
        schema = rows.schema.json()
        listed = self.spark.createDataFrame([(b, v, schema) for b, v in now.items()], LIST)
        listed.coalesce(1).write.mode("overwrite").parquet(version_path(f"{self.root}/versions", version))

    def create(self, rows: DataFrame) -> None:
        """Store the first version."""
        everything = range(self.buckets)
        self._write(rows, 0, dict.fromkeys(everything), everything)

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Store the next version, in which ``merge(rows, changes)`` replaces the rows of all buckets that ``changes`` touch.

        ``changes`` is read twice. ``merge`` gets the rows that lie in the touched buckets and
        returns rows of the same columns. A stream passes a ``version`` that is fixed for its batch.
        """
        last, written, schema = self._list(before=version)
        touched = [row[0] for row in changes.select(self._bucket(len(written))).distinct().collect()]
        if touched:
            rows = self._rows({b: written[b] for b in touched}, schema)
            self._write(merge(rows, changes), last + 1 if version is None else version, written, touched)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, kept by key or as plain Parquet files."""
    return KeyedTable(spark, path, []).read() if path_exists(spark, f"{path}/versions") else spark.read.parquet(path)
