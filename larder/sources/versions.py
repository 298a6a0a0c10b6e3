"""Tables replaced by version, so that a stopped write never loses the table.

A table's folder holds one subfolder per version. A version counts once its write is
complete, and readers take the newest one. Older versions stay until the storage's own
clean-up removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _filesystem(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder ``path`` exists in its file system."""
    files, location = _filesystem(spark, path)
    return files.exists(location)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``."""
    files, location = _filesystem(spark, path)
    return [status.getPath().getName() for status in files.listStatus(location)]


def version_path(root: str, version: int) -> str:
    """Folder of one version of the table at ``root``."""
    return f"{root}/v={version:012d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose write finished, oldest first."""
    if not path_exists(spark, root):
        return []
    found = sorted(int(name[2:]) for name in folder_names(spark, root) if name.startswith("v="))
    return [v for v in found if path_exists(spark, f"{version_path(root, v)}/_SUCCESS")]


def newest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None before the first."""
    found = complete_versions(spark, root)
    return version_path(root, found[-1]) if found else None


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``root`` and return it as stored."""
    spark = df.sparkSession
    path = version_path(root, max(complete_versions(spark, root), default=-1) + 1)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
