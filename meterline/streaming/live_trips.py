"""Steps of the live trip stages: pickups matched with their dropoffs, and spells of demand per zone.

Both take records as they come, look at the first of those that repeat a trip, and leave only what may still matter to the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.timecols import bucket_start_seconds, seconds_to_ts
from meterline.streaming.carried import Keep, Tables

DELAY_SECONDS = 10
LONGEST_TRIP = 6 * 3600
PAUSE = 15 * 60

_EVENT = "side string, trip_id long, time long, location_id int, partition int, offset long"
_END = "struct<partition:int,offset:long,time:long,location_id:int>"

WATCH_STATE = {"latest": "side string, latest long, forgotten long", "under_way": f"trip_id long, start {_END}, end {_END}, reported boolean"}
WATCH_OUTPUTS = {
    "impossible": f"{_EVENT}, timestamp timestamp",
    "late": _EVENT,
    "trips": "trip_id long, status string, start_location_id int, end_location_id int, start_time timestamp, end_time timestamp, duration_seconds long",
}

SPELL_STATE = {
    "seen": "trip_id long, time long",
    "open": "start_location_id int, first long, last long, trips long",
    "latest": "latest long",
}
SPELL_OUTPUTS = {
    "impossible": f"{_EVENT}, timestamp timestamp",
    "late": _EVENT,
    "spells": "start_location_id int, first_trip_time timestamp, last_trip_time timestamp, trip_count long",
}


def trip_ends(decoded: DataFrame, side: str) -> DataFrame:
    """Decoded records of one trip topic as events of ``side`` ``start`` or ``end``, without those that lack a trip id or time."""
    return decoded.select(
        F.lit(side).alias("side"),
        "trip_id",
        F.unix_seconds(f"{side}_time").alias("time"),
        F.col(f"{side}_location_id").alias("location_id"),
        "partition",
        "offset",
        "timestamp",
    ).where("trip_id IS NOT NULL AND time IS NOT NULL")


def watch_step(events: DataFrame, state: Tables, keep: Keep) -> Tables:
    """Report trips that have ended, or whose taxi is still out after ``LONGEST_TRIP`` seconds.

    Both topics must have passed a pickup by that time, with 10 seconds to spare, before its trip is overdue. The trip is then forgotten, and so is a
    completed one, so the state holds some hours of trips. Whatever comes for a forgotten trip in a later micro-batch is late.
    """
    spark = events.sparkSession
    columns = [f.split()[0] for f in _EVENT.split(", ")]
    forgotten = state["latest"].agg(F.max("forgotten")).first()[0]
    possible = F.timestamp_seconds("time") <= F.col("timestamp")
    is_late = F.coalesce(F.col("time") + LONGEST_TRIP < F.lit(forgotten).cast("long"), F.lit(False))
    new = events.where(possible & ~is_late)
    times = state["latest"].select("side", "latest").unionByName(new.select("side", F.col("time").alias("latest")))
    latest = {r["side"]: r["latest"] for r in times.groupBy("side").agg(F.max("latest").alias("latest")).collect()}
    mark = min(latest.values()) - DELAY_SECONDS if len(latest) == 2 else None

    def first(side: str) -> Column:
        return F.when(F.col("side") == side, F.struct("partition", "offset", "time", "location_id")).cast(_END)

    arrived = new.select("trip_id", first("start").alias("start"), first("end").alias("end"), F.lit(False).alias("reported"))
    took = F.col("end.time") - F.col("start.time")
    overdue = F.coalesce(F.col("start.time") + LONGEST_TRIP < F.lit(mark).cast("long"), F.lit(False))
    status = F.when(took.between(0, LONGEST_TRIP), "complete").when(overdue & F.col("start").isNotNull(), "overdue")
    trips = keep(
        state["under_way"]
        .unionByName(arrived)
        .groupBy("trip_id")
        .agg(F.min("start").alias("start"), F.min("end").alias("end"), F.max("reported").alias("reported"))
        .withColumn("status", F.when(~F.col("reported"), status))
    )
    complete = F.col("status") == "complete"
    over = F.coalesce(F.coalesce("start.time", "end.time") + LONGEST_TRIP < F.lit(mark).cast("long"), F.lit(False))
    return {
        "latest": spark.createDataFrame([(side, seen, mark) for side, seen in latest.items()], WATCH_STATE["latest"]),
        "under_way": trips.where(~over).select("trip_id", "start", "end", (F.col("reported") | F.col("status").isNotNull()).alias("reported")),
        "impossible": events.where(~possible).select(*columns, "timestamp"),
        "late": events.where(possible & is_late).select(*columns),
        "trips": trips.where("status IS NOT NULL").select(
            "trip_id",
            "status",
            F.col("start.location_id").alias("start_location_id"),
            F.when(complete, F.col("end.location_id")).alias("end_location_id"),
            seconds_to_ts("start.time").alias("start_time"),
            F.when(complete, seconds_to_ts("end.time")).alias("end_time"),
            F.when(complete, took).alias("duration_seconds"),
        ),
    }


def spell_step(events: DataFrame, state: Tables, keep: Keep) -> Tables:
    """Report runs of a zone's pickups at most ``PAUSE`` seconds apart that have ended by the latest pickup, less 10 seconds.

    What comes in a later micro-batch from before that time is late, since it might belong to a reported spell.

    Pickups of a zone within one span of ``PAUSE`` seconds always belong together. They are reduced to one row before the zone is put in order, so a busy zone
    has as many rows as the calendar has spans.
    """
    spark = events.sparkSession
    columns = [f.split()[0] for f in _EVENT.split(", ")]
    before = state["latest"].agg(F.max("latest")).first()[0]
    possible = F.timestamp_seconds("time") <= F.col("timestamp")
    is_late = F.coalesce(F.col("time") <= F.lit(before).cast("long") - DELAY_SECONDS, F.lit(False))
    first = F.min(F.struct("partition", "offset", "time", "location_id")).alias("first")
    known = state["seen"].select("trip_id", F.lit(True).alias("known"))
    firsts = events.where(possible & ~is_late).groupBy("trip_id").agg(first).select("trip_id", "first.time", "first.location_id")
    pickups = keep(firsts.join(known, "trip_id", "left_anti"))
    latest = max((t for t in (pickups.agg(F.max("time")).first()[0], before) if t is not None), default=None)
    mark = F.lit(latest).cast("long") - DELAY_SECONDS

    spans = pickups.groupBy(F.col("location_id").alias("start_location_id"), bucket_start_seconds("time", PAUSE).alias("span")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("trips")
    )
    in_order = Window.partitionBy("start_location_id").orderBy("first", "last")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spells = keep(
        state["open"]
        .unionByName(spans.drop("span"))
        .withColumn("begins", F.coalesce((F.col("first") - so_far > PAUSE).cast("int"), F.lit(1)))
        .withColumn("spell", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("start_location_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .withColumn("ended", F.col("last") + PAUSE <= mark)
    )
    return {
        "latest": spark.createDataFrame([(latest,)], SPELL_STATE["latest"]),
        "seen": state["seen"].unionByName(pickups.select("trip_id", "time")).where(F.col("time") > mark),
        "open": spells.where("NOT ended").select("start_location_id", "first", "last", "trips"),
        "impossible": events.where(~possible).select(*columns, "timestamp"),
        "late": events.where(possible & is_late).select(*columns),
        "spells": spells.where("ended").select(
            "start_location_id", seconds_to_ts("first").alias("first_trip_time"), seconds_to_ts("last").alias("last_trip_time"), F.col("trips").alias("trip_count")
        ),
    }
