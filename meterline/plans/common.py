"""Inputs shared by the jobs: pickups of the trip file and decoded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.timecols import seconds_to_ts, wall_seconds
from meterline.functions.wire import decode_daily, decode_hourly, decode_trip_end, decode_trip_start
from meterline.session import run_folder, table_path
from meterline.sources.tables import read_table, trip_scan

# Trips that took time, in epoch seconds (DuckDB).
TIMED_TRIPS_CTE = (
    "t AS (SELECT epoch_us(tpep_pickup_datetime) // 1000000 AS p, epoch_us(tpep_dropoff_datetime) // 1000000 AS d, "
    "PULocationID AS a, DOLocationID AS b FROM trip_records WHERE epoch_us(tpep_dropoff_datetime) // 1000000 > "
    "epoch_us(tpep_pickup_datetime) // 1000000)"
)


def trip_path(data_dir: str) -> str:
    return table_path(data_dir, "trip_records")


def trip_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pickup_time`` (instant, whole seconds) and ``PULocationID`` of trips with a pickup.

    Exact repeats count each time; no date filter applies.
    """
    raw = trip_scan(spark, trip_path(data_dir))
    return raw.where(F.col("tpep_pickup_datetime").isNotNull()).select(
        seconds_to_ts(wall_seconds("tpep_pickup_datetime")).alias("pickup_time"),
        F.col("PULocationID"),
    )


def timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that took time: pickup and dropoff in epoch seconds, and both zones."""
    return (
        trip_scan(spark, trip_path(data_dir))
        .select(
            wall_seconds("tpep_pickup_datetime").alias("pickup"),
            wall_seconds("tpep_dropoff_datetime").alias("dropoff"),
            F.col("PULocationID").alias("start_location_id"),
            F.col("DOLocationID").alias("end_location_id"),
        )
        .where("dropoff > pickup")
    )


def start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trip-start records, one per ``(partition, offset)``.

    Values are decoded before copies are removed, so the shuffle that removes
    them carries a few typed columns instead of the JSON text.
    """
    return decode_trip_start(read_table(spark, data_dir, "start_messages")).drop("timestamp").dropDuplicates(
        ["partition", "offset"]
    )


def end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trip-end records, one per ``(partition, offset)``."""
    return decode_trip_end(read_table(spark, data_dir, "end_messages")).drop("timestamp").dropDuplicates(
        ["partition", "offset"]
    )


def hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded hourly-counts records, re-sends included."""
    return decode_hourly(read_table(spark, data_dir, "hourly_messages"))


def daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded daily-counts records with broker ``timestamp``, re-sends included."""
    return decode_daily(read_table(spark, data_dir, "daily_messages"))


def trip_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs of both trip topics, one per record, with their instant.

    ``event_type, partition, offset, trip_id, location_id, event_ts``. Both
    topics are decoded, put together and freed of copies in a single
    shuffle keyed by ``(event_type, partition, offset)``.
    """
    starts = decode_trip_start(read_table(spark, data_dir, "start_messages")).select(
        F.lit("pickup").alias("event_type"),
        "partition",
        "offset",
        "trip_id",
        F.col("start_location_id").alias("location_id"),
        F.col("start_time").alias("event_ts"),
    )
    ends = decode_trip_end(read_table(spark, data_dir, "end_messages")).select(
        F.lit("dropoff").alias("event_type"),
        "partition",
        "offset",
        "trip_id",
        F.col("end_location_id").alias("location_id"),
        F.col("end_time").alias("event_ts"),
    )
    return starts.unionByName(ends).dropDuplicates(["event_type", "partition", "offset"])


def write_split(bad: DataFrame, good: DataFrame, job: str) -> DataFrame:
    """Write both parts of a checked table to a run folder, ``quarantine`` and ``passed``; returns the first."""
    spark = bad.sparkSession
    folder = run_folder(spark, job)
    good.write.parquet(f"{folder}/passed")
    bad.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")
