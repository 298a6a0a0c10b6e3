"""Joins with a key that holds most rows."""

import pytest
from pyspark.sql import functions as F

from larder.operators.skew import hot_keys, join_dimension


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_give_the_rows_of_a_plain_join(spark, how):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 11 == 0, None).otherwise(F.col("id"))
    rows = spark.range(6000).withColumn("key", key.cast("long"))
    # One hot key with two rows in the dimension, one without any, keys that only one side has.
    rows = rows.union(rows.select("id", F.lit(-1).cast("long")).limit(500))
    dimension = spark.range(0, 9000, 2).select(F.col("id").alias("key"), F.lit("a").alias("name")).union(spark.createDataFrame([(7, "b"), (7, "c"), (None, "d")], "key long, name string"))
    assert {r.key for r in hot_keys(rows, "key").collect()} == {7, -1}
    found, plain = join_dimension(rows, dimension, "key", how), rows.join(dimension, "key", how)
    assert found.columns == plain.columns and found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0


def test_hot_keys_of_nothing(spark):
    none = spark.createDataFrame([], "key long")
    assert join_dimension(none, none, "key").count() == 0
    with pytest.raises(ValueError):
        join_dimension(none, none, "key", "outer")
