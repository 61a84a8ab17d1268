"""Hourly pickup counts that impossible future times cannot upset.

A pickup time written in milliseconds lies tens of thousands of years ahead. In a plain watermarked stream one such record closes every
hour for good. Here a pickup later than its own record is set aside before it can move the watermark, and pickups that come
too late go to a table of their own instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.timecols import HOUR_SECONDS, bucket_start_seconds, instant_seconds, seconds_to_ts, slot_of
from meterline.operators.lateness import running_watermark
from meterline.streaming.carried import Keep, Tables

SLOT_SECONDS = 10
DELAY_SECONDS = 10

_PICKUP = "partition int, offset long, trip_id long, start_location_id int, pickup_time long"
STATE = {"marks": "slot long, latest long", "open": _PICKUP, "closed": "until long"}
# With this table in its state, the stage also remembers trips, so that one that is sent again counts once.
TRIP_STATE = {"trips": "trip_id long, pickup_time long"}
TRIP_MEMORY = 7 * 86_400
OUTPUTS = {
    "impossible": f"{_PICKUP}, timestamp timestamp",
    "late": _PICKUP,
    "hours": "hour_start timestamp, trip_count long, first_trip_time timestamp, last_trip_time timestamp",
}


def guarded_step(records: DataFrame | None, state: Tables, keep: Keep) -> Tables:
    """Sort new trip-start records into impossible, late and timely pickups, and count the hours that have closed.

    ``records`` are decoded, with their broker ``timestamp``. Those of one 10-second slot of it arrive together. A pickup is late if its hour
    had ended by the watermark of its slot: the latest possible pickup before the previous slot, less 10 seconds. An hour is
    counted once no slot can bring it timely pickups any more, or, without new records, once the latest pickup is 10 seconds past it; what comes for it after
    that is late.

    Timely pickups of open hours stay in ``open`` one by one, so that copies of a record count once even if they arrive apart. If the state has ``trips``, only
    the first possible record of a trip counts, in the order of ``(partition, offset)`` within a micro-batch. One that is sent again is neither timely nor late. Trips
    are remembered for ``TRIP_MEMORY`` seconds after their pickup.
    """
    spark = state["marks"].sparkSession
    columns = [f.split()[0] for f in _PICKUP.split(", ")]
    last_slot = state["marks"].agg(F.max("slot")).first()[0]
    until = state["closed"].agg(F.max("until")).first()[0]
    timely, late, impossible = state["open"], spark.createDataFrame([], OUTPUTS["late"]), spark.createDataFrame([], OUTPUTS["impossible"])
    slots = state["marks"]
    if records is not None:
        # Partitions may lag behind one another; what comes later than a newer slot belongs to that one.
        slot = F.greatest(slot_of("timestamp", SLOT_SECONDS), F.lit(last_slot).cast("long"))
        unique = records.dropDuplicates(["partition", "offset"])
        new = unique.select(
            "*", instant_seconds("start_time").alias("pickup_time"), slot.alias("slot"), (F.col("start_time") <= F.col("timestamp")).alias("possible")
        )
        new = keep(new)
        impossible = new.where("NOT possible").select(*columns, "timestamp")
        latest = F.max(F.when(F.col("possible"), F.col("pickup_time"))).alias("latest")
        slots = slots.unionByName(new.groupBy("slot").agg(latest)).groupBy("slot").agg(F.max("latest").alias("latest"))
        pickups = new.where("possible")
        if "trips" in state:
            pickups = keep(_first_records(pickups, state["trips"]))
            trips = state["trips"].unionByName(pickups.where("trip_id IS NOT NULL").select("trip_id", "pickup_time"))
        judged = pickups.join(running_watermark(slots, "slot", "latest", DELAY_SECONDS), "slot", "left")
        is_late = F.coalesce(_hour_end() <= F.greatest("watermark", F.lit(until).cast("long")), F.lit(False))
        judged = keep(judged.select(*columns, is_late.alias("is_late")))
        late = judged.where("is_late").select(*columns)
        timely = timely.unionByName(judged.where("NOT is_late").select(*columns)).dropDuplicates(["partition", "offset"])

    # The two newest slots may go on; of the others only the latest pickup matters.
    newest = F.least(F.row_number().over(Window.orderBy(F.desc("slot"))), F.lit(3))
    marks = slots.withColumn("newest", newest).groupBy("newest").agg(F.max("slot").alias("slot"), F.max("latest").alias("latest")).collect()
    settled = [m["latest"] for m in marks if m["latest"] is not None and (records is None or m["newest"] == 3)]
    until = max([seen - DELAY_SECONDS for seen in settled] + [until] * (until is not None), default=None)
    ended = F.coalesce(_hour_end() <= F.lit(until).cast("long"), F.lit(False))
    hours = (
        timely.where(ended)
        .groupBy(bucket_start_seconds("pickup_time", HOUR_SECONDS).alias("hour"))
        .agg(F.count("*").alias("trip_count"), F.min("pickup_time").alias("first"), F.max("pickup_time").alias("last"))
        .select(seconds_to_ts("hour").alias("hour_start"), "trip_count", seconds_to_ts("first").alias("first_trip_time"), seconds_to_ts("last").alias("last_trip_time"))
    )
    left = {}
    if "trips" in state:
        newest_pickup = max((m["latest"] for m in marks if m["latest"] is not None), default=0)
        left["trips"] = (state["trips"] if records is None else trips).where(F.col("pickup_time") > newest_pickup - TRIP_MEMORY)
    return left | {
        "marks": spark.createDataFrame([(m["slot"], m["latest"]) for m in marks], STATE["marks"]),
        "closed": spark.createDataFrame([(until,)], STATE["closed"]),
        "open": timely.where(~ended),
        "impossible": impossible,
        "late": late,
        "hours": hours,
    }


def _hour_end():
    return bucket_start_seconds("pickup_time", HOUR_SECONDS) + HOUR_SECONDS


def _first_records(pickups: DataFrame, known: DataFrame) -> DataFrame:
    """The first record of every trip that is not ``known`` yet, and all records that name no trip."""
    fields = ["partition", "offset", "start_location_id", "pickup_time", "slot"]
    named = pickups.where("trip_id IS NOT NULL").groupBy("trip_id").agg(F.min(F.struct(*fields)).alias("first")).select("trip_id", "first.*")
    return named.join(known, "trip_id", "left_anti").unionByName(pickups.where("trip_id IS NULL").select("trip_id", *fields))
