"""The producer side: trips to topic records, and the conservation audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.functions.wire import TOPIC_TRIP_END, TOPIC_TRIP_START, encode_trip_event
from meterline.operators import events, rollups
from meterline.plans.common import trip_path
from meterline.session import run_folder
from meterline.sources.tables import trip_scan
from meterline.sources.topics import read_topic, topic_folder, write_topic
from meterline.functions.wire import decode_trip_start


TRIP_COUNT_AUDIT_SQL = (
    "SELECT 'events_read' AS stage, 2 * count(*) AS total FROM trip_records UNION ALL "
    "SELECT 'events_published', 2 * count(*) FROM trip_records UNION ALL "
    "SELECT 'hourly_trips', count(tpep_pickup_datetime) FROM trip_records UNION ALL "
    "SELECT 'daily_trips', count(tpep_pickup_datetime) FROM trip_records"
)


def publish_trip_events(spark: SparkSession, path: str, root: str) -> dict[str, int]:
    """Publish every trip of the trip file at ``path`` to file topics under ``root``.

    Pickups go to ``trip-start`` and dropoffs to ``trip-end``, one folder per
    topic, each record a JSON value with a null key; a trip's two records
    share its ``trip_id``. Nothing is filtered. Each topic is written straight
    from the executors by its own pass over the (column-pruned) file; the
    counts of rows read and records written are gathered by observation
    during those passes and returned.
    """
    counts: dict[str, int] = {}
    for topic, pick in ((TOPIC_TRIP_START, events.pickup_events), (TOPIC_TRIP_END, events.dropoff_events)):
        obs = Observation(topic)
        records = encode_trip_event(pick(events.trips_with_ids(spark, path))).select("key", "value")
        write_topic(records.observe(obs, F.count(F.lit(1)).alias("n")), topic_folder(root, topic), topic)
        counts[topic] = int(obs.get["n"])
    counts["events_read"] = 2 * trip_scan(spark, path).count()
    counts["events_published"] = counts[TOPIC_TRIP_START] + counts[TOPIC_TRIP_END]
    return counts


def trip_events_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip as a pickup record for trip-start and a dropoff record for trip-end.

    The records are written to one folder per topic in a run folder, with
    the totals read and published in an audit table beside them; the
    published records are returned.
    """
    root = run_folder(spark, "trip_events_publish")
    counts = publish_trip_events(spark, trip_path(data_dir), root)
    spark.createDataFrame(
        [("events_read", counts["events_read"]), ("events_published", counts["events_published"])],
        "stage string, total bigint",
    ).write.parquet(f"{root}/audit")
    return read_topic(spark, f"{root}/{TOPIC_TRIP_START}").unionByName(
        read_topic(spark, f"{root}/{TOPIC_TRIP_END}")
    ).select("topic", "key", "value")


def trip_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals entering each stage of one run, so loss between stages shows.

    ``events_read`` is two per input trip; ``events_published`` the records
    written to both topics; ``hourly_trips`` the pickups in the hourly counts
    of the trip-start topic; ``daily_trips`` the trips in the days rolled up
    from those hours. The four totals are written to an audit table beside
    the run and returned.
    """
    root = run_folder(spark, "trip_count_audit")
    path = trip_path(data_dir)
    publish_trip_events(spark, path, root)
    starts = read_topic(spark, f"{root}/{TOPIC_TRIP_START}")
    ends = read_topic(spark, f"{root}/{TOPIC_TRIP_END}")
    hourly = rollups.hourly_counts(decode_trip_start(starts), "start_time")
    daily = rollups.daily_counts(hourly)
    totals = (
        trip_scan(spark, path).agg((F.count(F.lit(1)) * 2).alias("total")).select(F.lit("events_read").alias("stage"), "total")
        .unionByName(
            starts.unionByName(ends).agg(F.count(F.lit(1)).alias("total")).select(
                F.lit("events_published").alias("stage"), "total"
            )
        )
        .unionByName(hourly.agg(F.sum("trip_count").alias("total")).select(F.lit("hourly_trips").alias("stage"), "total"))
        .unionByName(
            daily.agg(F.sum("daily_trip_count").alias("total")).select(F.lit("daily_trips").alias("stage"), "total")
        )
        .select("stage", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"))
    )
    totals.write.parquet(f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")
