"""Shared preparation of vector tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether an array is given, not empty and has finite components only."""
    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def padded(frame: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Bring the arrays of a column to the longest length with zeros; also gives that length."""
    width = frame.agg(F.max(F.size(name))).first()[0] or 1
    zero = F.lit(0).cast(frame.schema[name].dataType.elementType)
    return frame.withColumn(name, F.concat(name, F.array_repeat(zero, F.lit(width) - F.size(name)))), width


def matrix(column: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """Rows of a matrix from a column of arrays of one length."""
    return np.stack(column.to_numpy()).astype(kind) if len(column) else np.empty((0, width), kind)
