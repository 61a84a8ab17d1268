"""Topic records on files or Kafka.

A topic record has the Kafka shape ``key, value, topic, partition, offset,
timestamp``. Where no broker is available a topic is a folder of Parquet
files with the same columns; the Kafka functions keep the same interface for
deployments that have the connector.

File topics written here are idempotent per micro-batch: batch ``b`` always
goes to the same sub-folder, and once complete it is never written again, so
readers see each record once even if the batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.session import is_complete

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

_POSITION_BITS = 33


def topic_folder(root: str, topic: str) -> str:
    """Folder of file topic ``topic`` under ``root``."""
    return f"{root.rstrip('/')}/{topic}"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of topic records from a Parquet file or a file-topic folder."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topic records from a folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the topic records of one table, be it a single Parquet file or a folder of part files.

    A stream takes a single file only through a pattern, so the last letter of the path is written as one.
    """
    return spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")


def kafka_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream records of one Kafka topic with text key and value.

    Needs the Spark Kafka connector on the classpath. Starts from the
    earliest offset by default so that nothing sent before the query started
    is lost.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )


def as_topic_records(records: DataFrame, topic: str | None, batch_id: int = 0) -> DataFrame:
    """Give ``(key, value)`` rows the full record shape.

    ``partition`` is the index of the writing task and ``offset`` grows with
    the batch id and the position in the task, so offsets are unique per
    partition and rise in write order. ``topic`` comes from the argument or
    from a ``topic`` column already present.
    """
    position = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), _POSITION_BITS
    )
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        topic_col.cast("string").alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.shiftleft(F.lit(batch_id).cast("long"), _POSITION_BITS) + position).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def write_topic(records: DataFrame, folder: str, topic: str | None, batch_id: int = 0) -> None:
    """Write ``(key, value)`` rows to file topic ``folder`` as micro-batch ``batch_id``.

    Without ``topic`` the rows name their own topics in a column of that name.
    The batch lands in its own sub-folder. One that is complete stays as it is, since a running
    stream would take rewritten files for new input; an unfinished one is overwritten.
    """
    if not batch_published(records.sparkSession, folder, batch_id):
        as_topic_records(records, topic, batch_id).write.mode("overwrite").parquet(_batch_folder(folder, batch_id))


def batch_published(spark: SparkSession, folder: str, batch_id: int = 0) -> bool:
    """Whether a batch of a file topic is complete."""
    return is_complete(spark, _batch_folder(folder, batch_id))


def _batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch-{batch_id:012d}"


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(key, value)`` rows to a Kafka topic from the executors."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def append_text(lines: DataFrame, folder: str, batch_id: int = 0, column: str = "line") -> None:
    """Append report text as micro-batch ``batch_id`` of a text report folder.

    Lines keep the order of ``lines``; a retried batch overwrites its own
    sub-folder instead of appending twice.
    """
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(
        f"{folder.rstrip('/')}/batch-{batch_id:012d}"
    )
