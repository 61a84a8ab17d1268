"""Trip ids, events, the global timeline and the replay schedule, checked by their laws."""

from __future__ import annotations

from pyspark.sql import functions as F
from meterline.operators.ordering import event_order, number_in_order
from meterline.plans import topics, trip_file
from meterline.sources.topics import read_topic


def test_trip_ids_are_unique_and_repeatable(spark, sf001, odd):
    for data_dir in (sf001, odd):
        ids = trip_file.trip_ids_assign(spark, data_dir)
        n = ids.count()
        assert ids.where(F.col("trip_id").isNull()).count() == 0
        assert ids.select("trip_id").distinct().count() == n
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        try:
            again = trip_file.trip_ids_assign(spark, data_dir)
            assert again.exceptAll(ids).count() == 0 and ids.exceptAll(again).count() == 0
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_trip_gives_a_pickup_and_a_dropoff(spark, odd):
    trips = spark.read.parquet(f"{odd}/trip_records.parquet").count()
    rows = trip_file.trip_event_rows(spark, odd)
    assert rows.count() == 2 * trips
    per_trip = rows.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("event_type").alias("types")
    )
    assert per_trip.where((F.col("n") != 2) | (F.col("types") != 2)).count() == 0
    pickups = trip_file.pickup_events(spark, odd)
    dropoffs = trip_file.dropoff_events(spark, odd)
    union = pickups.unionByName(dropoffs).drop("trip_id")
    assert union.exceptAll(rows.drop("trip_id")).count() == 0


def test_timeline_is_gap_free_and_ordered(spark, sf0001):
    timeline = topics.event_timeline(spark, sf0001)
    n = timeline.count()
    seq = timeline.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert tuple(seq) == (1, n, n)
    rows = timeline.orderBy("seq").collect()
    keys = [
        (r["event_time"], -1 if r["trip_id"] is None else r["trip_id"], 0 if r["event_type"] == "pickup" else 1)
        for r in rows
    ]
    assert keys == sorted(keys)
    first = topics.first_events(spark, sf0001).orderBy("seq").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in rows[:100]]


def test_numbering_survives_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("event_time"),
        F.col("id").alias("trip_id"),
        F.lit("pickup").alias("event_type"),
        F.lit(None).cast("int").alias("location_id"),
    )
    out = number_in_order(df, event_order()).orderBy("seq").collect()
    assert [r["seq"] for r in out] == list(range(1, 5001))
    assert [(r["event_time"], r["trip_id"]) for r in out] == sorted((r["event_time"], r["trip_id"]) for r in out)


def test_replay_schedule_laws(spark, odd):
    schedule = trip_file.event_replay_schedule(spark, odd)
    assert schedule.count() == 2 * spark.read.parquet(f"{odd}/trip_records.parquet").count()
    nulls = schedule.where(F.col("event_time").isNull())
    assert nulls.where(F.col("slice_id").isNotNull() | F.col("release_ms").isNotNull()).count() == 0
    t0 = schedule.agg(F.min("event_time")).first()[0]
    bad = schedule.where(
        F.col("event_time").isNotNull()
        & (F.col("release_ms") != F.floor((F.col("event_time") - F.lit(t0)) * 1000 / 3600))
    )
    assert bad.count() == 0
    bounds = schedule.where(F.col("slice_id").isNotNull()).groupBy("slice_id").agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi")
    ).orderBy("slice_id").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(bounds, bounds[1:]))


def test_replayed_events_are_published_slice_after_slice(spark, odd, scratch):
    schedule = trip_file.event_replay_schedule(spark, odd, root=f"{scratch}/replay")
    value = F.from_json("value", "trip_id long, time long")
    published = read_topic(spark, f"{scratch}/replay/published").orderBy("partition", "offset").select("topic", value["time"]).collect()
    times = [time for _, time in published]
    timed = [time for time in times if time is not None]
    assert len(times) == schedule.count()
    assert times == sorted(timed) + [None] * (len(times) - len(timed))
    assert {topic for topic, _ in published} == {"trip-start", "trip-end"}
