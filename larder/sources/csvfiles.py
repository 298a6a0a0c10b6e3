"""CSV data sets with a header, quoted cells and exact round trips.

Cells holding commas, quotes or line breaks are quoted with inner quotes
doubled, so JSON and free text read back whole. Writers keep leading and
trailing blanks (Spark's CSV writer trims them unless told otherwise) and write
UTF-8. Readers take every column as text and read multi-line records. Large files are
split over tasks when every record takes one line; Spark can't split them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV data set; nulls become empty fields, text is not trimmed."""
    (
        df.write.mode(mode)
        .options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path)
    )


def _has_broken_records(spark: SparkSession, path: str) -> bool:
    """Whether some cell holds a line break: then a line has an odd number of quotes, or a carriage return before its end."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.where((quotes % 2 == 1) | line.rlike(r"\r(?!\z)")).isEmpty()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV data set with every column as text; empty fields read as null."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", _has_broken_records(spark, path))
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def iso_utc_text(ts) -> F.Column:
    """ISO text of a timestamp in the session zone (UTC in larder jobs).

    Microseconds are written only when non-zero, as ``2024-01-26T20:33:51``
    or ``2024-01-26T20:33:51.001263``.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(frac)
