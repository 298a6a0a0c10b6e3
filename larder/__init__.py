"""larder: order, review and customer analytics for a restaurant chain, built on Spark.

The package lands relational extracts and a live order topic, keeps dimensions
current, derives validated fact tables and publishes sales, review and customer
aggregates. Every operator is a function of DataFrames, so the same code runs on
batch and streaming inputs and scales with the cluster.

Subpackages:

* ``functions`` -- column expressions (time parsing, money, JSON answers).
* ``operators`` -- reusable DataFrame operators (rules, upserts, change data,
  top-1 per group, nesting).
* ``sources`` -- table readers and writers (Parquet, CSV, JDBC, topic records).
* ``plans`` -- the datasets and reports, each a composition of operators.
* ``streaming`` -- incremental versions of the bronze, silver and dimension jobs.
"""

__version__ = "0.1.0"
