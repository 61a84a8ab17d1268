"""Running stage queries: micro-batch fan-out to topics, reports and tables.

Each stage query hands every micro-batch to :class:`FanOut`, which persists
the batch once, skips it when empty, and writes each output under the batch
id. A retried batch overwrites its own outputs, so a restart from the
checkpoint neither loses nor repeats a row in the sinks.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from meterline.sources.topics import append_text, write_kafka, write_topic

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# How long to wait for a finished query's last report, which Spark delivers beside the query.
REPORT_SECONDS = 60

BatchWriter = Callable[[DataFrame, int], None]


@dataclass
class FanOut:
    """A ``foreachBatch`` sink that feeds several outputs from one micro-batch, all at the same time."""

    writers: list[BatchWriter] = field(default_factory=list)

    def add(self, writer: BatchWriter) -> "FanOut":
        self.writers.append(writer)
        return self

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Counting computes all partitions at once. isEmpty() would take a few at a time, and outputs that start on a
            # half-computed batch can compute a partition, state included, once for each of them.
            if not batch.count():
                return
            with ThreadPoolExecutor(len(self.writers)) as pool:
                writes = [pool.submit(inheritable_thread_target(write), batch, batch_id) for write in self.writers]
            for write in writes:
                write.result()
        finally:
            batch.unpersist()


def table_writer(folder: str, partition_by: list[str] | None = None) -> BatchWriter:
    """Write each batch's rows as Parquet under ``folder/batch-<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{folder.rstrip('/')}/batch-{batch_id:012d}")

    return write


def topic_writer(folder: str, topic: str, encode: Callable[[DataFrame], DataFrame]) -> BatchWriter:
    """Publish each batch, encoded to ``(key, value)``, to a file topic."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(encode(batch), folder, topic, batch_id)

    return write


def kafka_writer(bootstrap_servers: str, topic: str, encode: Callable[[DataFrame], DataFrame]) -> BatchWriter:
    """Publish each batch, encoded to ``(key, value)``, to a Kafka topic (needs the connector).

    Kafka writes are at least once; the daily stage keeps the first record
    per hour, so a re-sent hour does not count twice downstream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_kafka(encode(batch), bootstrap_servers, topic)

    return write


def report_writer(
    folder: str, render: Callable[[DataFrame], DataFrame], order_col: str, column: str = "line"
) -> BatchWriter:
    """Append each batch's report text, in ``order_col`` order, to a text report folder.

    A batch's report holds one line per window it closed, so it is sorted in
    one task; no range sampling is needed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_text(render(batch).coalesce(1).sortWithinPartitions(order_col), folder, batch_id, column)

    return write


class ProgressTotals(StreamingQueryListener):
    """Adds up what queries report batch by batch, of which Spark itself keeps only the latest reports."""

    def __init__(self) -> None:
        self.runs: dict[str, dict[str, int]] = defaultdict(
            lambda: {"input_rows": 0, "rows_dropped_by_watermark": 0, "state_rows": 0}
        )
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        totals = self.runs[str(progress.runId)]
        totals["input_rows"] += progress.numInputRows
        totals["rows_dropped_by_watermark"] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        if progress.stateOperators:
            totals["state_rows"] = sum(op.numRowsTotal for op in progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def of(self, query: StreamingQuery) -> dict[str, int]:
        """Rows read, rows dropped behind the watermark and final state size of a query that has ended."""
        if not self.ended[str(query.runId)].wait(REPORT_SECONDS):
            raise TimeoutError(f"no final report of query {query.name}")
        return self.runs[str(query.runId)]


def run_stage(
    stream: DataFrame,
    sink: FanOut,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
    wait: bool = True,
    state_partitions: int | None = None,
    spill: bool = False,
    metrics: str | None = None,
) -> StreamingQuery:
    """Start a stage query writing through ``sink`` with its own checkpoint.

    ``trigger`` defaults to ``{"availableNow": True}``, which takes all
    available input and stops; pass ``{"processingTime": "1 second"}`` for a
    live run. With ``wait`` the call returns after an ``availableNow`` run
    has finished. ``state_partitions`` sets the number of state-store
    partitions of a new query (a query keeps the number its checkpoint
    recorded); stages whose state is bounded by the calendar need few. With ``spill`` the state
    lives in RocksDB and can outgrow memory, for stages that remember single records.
    A run that was waited for stores its totals in a folder of its own under ``metrics``, if given.
    """
    trigger = trigger or {"availableNow": True}
    writer = (
        stream.writeStream.queryName(name)
        .outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    settings = {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if spill:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
        # Knowing the number of state rows costs a look-up at every change, which only the stored totals need.
        settings[COUNT_STATE_ROWS] = str(bool(metrics)).lower()
    spark = stream.sparkSession
    conf = spark.conf
    totals = ProgressTotals()
    wait = wait and bool(trigger.get("availableNow"))
    if wait and metrics:
        spark.streams.addListener(totals)
    previous = {name: conf.get(name, None) for name in settings}
    try:
        try:
            for name, value in settings.items():
                conf.set(name, value)
            query = writer.start()
        finally:
            for name, value in previous.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
        if wait:
            query.awaitTermination()
            if metrics:
                write_metrics(spark, f"{metrics}/run-{query.runId}", totals.of(query))
    finally:
        if wait and metrics:
            spark.streams.removeListener(totals)
    return query


def write_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Store a stage's metrics as one JSON line next to its outputs."""
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True),)], "value string").write.mode("overwrite").text(
        folder
    )


def create_table(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Create an empty result table unless one exists, so it can be read before any batch lands."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)


def read_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows a stage wrote under ``folder``; empty with ``schema`` when none were written.

    A stage that emitted nothing has written no folder; an empty table is
    created first so that reading never has to fail and recover.
    """
    create_table(spark, folder, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
