"""A weekday baseline that slowly forgets, so that a lasting change of traffic becomes the new normal.

Each observation's weight halves with every ``HALF_LIFE`` days of age. Weighted sums fade as a whole, so a weekday's history is one
row of sums, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.timecols import epoch_day, weekday_name
from meterline.streaming.carried import Keep, Tables

HALF_LIFE = 56
THRESHOLD = 1.5

_SUMS = ["n", "weight", "weighted", "squared"]
STATE = {"baseline": "day_of_week string, day int, origin long, n long, weight double, weighted double, squared double"}
OUTPUTS = {
    "alerts": "day_start timestamp, day_of_week string, anomaly_type string, actual_trips long, expected_trips double, stddev double, z_score double, "
    "percent_diff double, history_count long"
}


def fading_step(observed: DataFrame, state: Tables, keep: Keep) -> Tables:
    """Score each new day against its weekday up to and including itself, and leave the weekday's faded sums.

    ``observed`` holds ``day_start, daily_trip_count, partition, offset``; a day's first record counts. Days arrive in date order: one that is not after the last of its
    weekday is a re-send and ignored.
    """
    baseline = state["baseline"]
    first = F.min(F.struct("partition", "offset", "daily_trip_count"))["daily_trip_count"]
    days = observed.groupBy("day_start").agg(first.alias("x")).select("day_start", "x", weekday_name("day_start").alias("day_of_week"), epoch_day("day_start").alias("day"))
    known = baseline.select("day_of_week", F.col("day").alias("last_day"), F.col("origin").alias("known_origin"))
    new = days.join(known, "day_of_week", "left").where("last_day IS NULL OR day > last_day")

    # Counts are taken from the weekday's first one, which keeps the sums small, and weights from the day of the earliest row.
    weekday = Window.partitionBy("day_of_week").orderBy("day")
    new = new.withColumn("origin", F.coalesce("known_origin", F.first("x").over(weekday))).withColumn("since", F.coalesce("last_day", F.first("day").over(weekday)))
    gain = F.pow(F.lit(2.0), (F.col("day") - F.col("since")) / HALF_LIFE)
    apart = (F.col("x") - F.col("origin")).cast("double")
    own = new.select("day_of_week", "day", "since", "origin", "day_start", "x", F.lit(1).cast("long").alias("n"), gain.alias("weight"), (gain * apart).alias("weighted"), (gain * apart * apart).alias("squared"))
    carried = baseline.select("day_of_week", "day", F.col("day").alias("since"), "origin", F.lit(None).cast("timestamp").alias("day_start"), F.lit(None).cast("long").alias("x"), *_SUMS)
    so_far = weekday.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = keep(own.unionByName(carried).select("day_of_week", "day", "since", "origin", "day_start", "x", *[F.sum(c).over(so_far).alias(c) for c in _SUMS]))

    offset = F.col("weighted") / F.col("weight")
    scored = (
        sums.where("x IS NOT NULL")
        .withColumn("expected_trips", F.col("origin") + offset)
        .withColumn("stddev", F.sqrt(F.greatest(F.col("squared") / F.col("weight") - offset * offset, F.lit(0.0))))
        .withColumn("apart", F.col("x") - F.col("expected_trips"))
        .withColumn("z_score", F.try_divide(F.abs("apart"), "stddev"))
    )
    alerts = scored.where((F.col("n") >= 2) & (F.col("z_score") > THRESHOLD)).select(
        "day_start",
        "day_of_week",
        F.when(F.col("apart") > 0, "HIGH").otherwise("LOW").alias("anomaly_type"),
        F.col("x").alias("actual_trips"),
        "expected_trips",
        "stddev",
        "z_score",
        (F.try_divide("apart", "expected_trips") * 100).alias("percent_diff"),
        F.col("n").alias("history_count"),
    )
    last = sums.groupBy("day_of_week").agg(F.max_by(F.struct("day", "since", "origin", *_SUMS), "day").alias("s")).select("day_of_week", "s.*")
    fade = F.pow(F.lit(2.0), (F.col("since") - F.col("day")) / HALF_LIFE)
    left = last.select("day_of_week", "day", "origin", "n", *[(F.col(c) * fade).alias(c) for c in _SUMS[1:]])
    return {"baseline": left, "alerts": alerts}
