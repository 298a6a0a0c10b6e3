"""Starting incremental queries and locating streamed inputs.

Every streaming job appends to a Parquet table and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off. Jobs run with
``availableNow`` triggers: each start processes everything that arrived
(respecting the per-batch limits) and stops, which suits scheduled refreshes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import TOPIC_RECORD

# Files are read however old they are: by default Spark skips, without an error, files a
# week older than the newest one seen.
MAX_FILE_AGE = "36500d"
# Records read from the order topic per micro-batch.
MAX_RECORDS_PER_BATCH = 50_000
# Records that one task decodes, as far as there are cores.
RECORDS_PER_TASK = 50_000


def stream_glob(root: str, name: str) -> str:
    """A streamable path for table ``name``: matches a file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def topic_records(
    spark: SparkSession,
    kafka_options: dict[str, str] | None = None,
    files: str | None = None,
    max_per_batch: int = MAX_RECORDS_PER_BATCH,
) -> DataFrame:
    """Raw order-topic records as a stream.

    With ``kafka_options`` (bootstrap servers, topic, security settings) the
    records come from the broker, starting at the earliest offset, at most
    ``max_per_batch`` per micro-batch, failing when offsets were lost. With
    ``files`` they come from Parquet files holding the same record columns. A
    micro-batch then takes as many files as stay within ``max_per_batch``, at least
    one, and the records of large batches are dealt over the cores.
    """
    if kafka_options is not None:
        return (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", str(max_per_batch))
            .option("failOnDataLoss", "true")
            .options(**kafka_options)
            .load()
        )
    per_file = spark.read.schema(TOPIC_RECORD).parquet(files).groupBy("_metadata.file_path").count()
    largest = per_file.agg(F.max("count")).first()[0] or 1
    files_per_batch = max(1, max_per_batch // largest)
    records = table_stream(spark, files, TOPIC_RECORD, files_per_batch)
    tasks = min(spark.sparkContext.defaultParallelism, -(-largest * files_per_batch // RECORDS_PER_TASK))
    return records.repartition(tasks) if tasks > 1 else records


def table_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 16) -> DataFrame:
    """Rows appended to the Parquet table at ``path``, as a stream."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return stream.option("maxFileAge", MAX_FILE_AGE).parquet(path)


def run_to_table(stream: DataFrame, target: str, checkpoint: str, name: str | None = None) -> None:
    """Append the stream to ``target`` until all available input is processed."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start(target).awaitTermination()


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Call ``write`` for each micro-batch until all available input is processed.

    After a stop, the unfinished batch comes again with the same number and rows.
    """
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).queryName(name).start().awaitTermination()
