"""Keyed upserts, quarantines and loss checks."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from meterline.plans import topics, trip_file

UTC = datetime.timezone.utc


def _records(spark, rows):
    return spark.createDataFrame(rows, "day_start timestamp, daily_trip_count long, partition int, offset long")


def test_repeated_rows_law(spark, odd):
    raw = spark.read.parquet(f"{odd}/trip_records.parquet")
    repeated = trip_file.repeated_trip_rows(spark, odd)
    extra = repeated.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert extra == raw.count() - raw.distinct().count()


def test_hourly_gaps_lie_between_named_hours(spark, odd):
    gaps = topics.hourly_topic_gaps(spark, odd)
    named = topics.hourly_message_decode(spark, odd).where(F.col("hour_start").isNotNull())
    assert gaps.join(named, "hour_start").count() == 0
    lo, hi = named.agg(F.min("hour_start"), F.max("hour_start")).first()
    assert gaps.where((F.col("hour_start") < F.lit(lo)) | (F.col("hour_start") > F.lit(hi))).count() == 0


def test_audit_conserves_trips(spark, odd):
    from meterline.plans import producer

    totals = {r["stage"]: r["total"] for r in producer.trip_count_audit(spark, odd).collect()}
    trips = spark.read.parquet(f"{odd}/trip_records.parquet")
    assert totals["events_read"] == totals["events_published"] == 2 * trips.count()
    with_pickup = trips.where(F.col("tpep_pickup_datetime").isNotNull()).count()
    assert totals["hourly_trips"] == totals["daily_trips"] == with_pickup


def test_published_records_share_trip_ids(spark, odd):
    from meterline.plans import producer

    records = producer.trip_events_publish(spark, odd)
    assert records.count() == 2 * spark.read.parquet(f"{odd}/trip_records.parquet").count()
    ids = records.select("topic", F.get_json_object("value", "$.trip_id").alias("id"))
    per_id = ids.groupBy("id").agg(F.countDistinct("topic").alias("topics"), F.count(F.lit(1)).alias("n"))
    assert per_id.where((F.col("topics") != 2) | (F.col("n") != 2)).count() == 0
