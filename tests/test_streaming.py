"""Streaming stages: closing rules with late rows, and restart from a checkpoint."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from meterline.functions.wire import decode_hourly
from meterline.sources.topics import read_topic, read_topic_stream, write_topic
from meterline.streaming.runner import FanOut, run_stage, table_writer

BASE = 1738368000  # 2025-02-01 00:00:00 UTC


def publish(spark, folder, batch, seconds, first_offset):
    """Write made-up trip-start records, one file per batch, pickups at BASE + seconds."""
    rows = [
        (None, json.dumps({"trip_id": first_offset + i, "time": BASE + s, "PULocationID": 1}), "trip-start", 0, first_offset + i)
        for i, s in enumerate(seconds)
    ]
    spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp()
    ).coalesce(1).write.parquet(f"{folder}/batch-{batch:04d}")


def test_a_published_batch_is_not_written_again(spark, scratch):
    """Made-up records: a batch that is retried after it was published reaches a running stream once."""
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    for _ in range(2):
        write_topic(rows, f"{scratch}/topic", "daily-counts", 4)
        run_stage(read_topic_stream(spark, f"{scratch}/topic"), FanOut().add(table_writer(f"{scratch}/out")), f"{scratch}/ck", "seen")
    assert read_topic(spark, f"{scratch}/out").count() == 2


def test_a_batch_is_computed_once_and_all_at_once(spark):
    """Two outputs read a batch whose every partition was computed by one job before they started."""
    runs = spark.sparkContext.accumulator(0)
    seen = []

    def passed(batches):
        runs.add(1)
        yield from batches

    def writer(batch, batch_id):
        seen.append(runs.value)
        batch.write.format("noop").mode("overwrite").save()

    rows = spark.range(0, 64, 1, 16)
    FanOut().add(writer).add(writer)(rows.mapInArrow(passed, rows.schema), 0)
    assert seen == [16, 16]
    assert runs.value == 16
