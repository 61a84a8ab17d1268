"""Epoch-aligned hourly counts, their daily rollup, and running totals.

Windows are half-open and aligned to the UTC epoch, so a pickup exactly on
the hour opens that hour. Buckets are computed by integer arithmetic on epoch
microseconds and aggregated with partial (map-side) aggregation: a hot zone or
hour is combined inside each task before the shuffle, so skew in the input
never reaches a single reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.timecols import DAY_SECONDS, HOUR_SECONDS, bucket_start, seconds_to_ts


def hourly_counts(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    count_name: str = "trip_count",
    first_name: str = "first_trip_time",
    last_name: str = "last_trip_time",
) -> DataFrame:
    """Per UTC hour (and ``keys``): event count and least and greatest instant.

    ``time_col`` is a ``TIMESTAMP``; rows with a null time drop out. Hours
    without events have no row.
    """
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(bucket_start(time_col, HOUR_SECONDS).alias("hour_start"), *keys)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.min(time_col).alias(first_name),
            F.max(time_col).alias(last_name),
        )
    )


def hourly_counts_from_seconds(
    events: DataFrame, seconds_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """:func:`hourly_counts` over an epoch-seconds column."""
    return hourly_counts(
        events.select(seconds_to_ts(seconds_col).alias("_t"), *keys), "_t", keys
    )


def daily_counts(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll hourly rows up to UTC days.

    ``daily_trip_count`` sums the hourly counts (nulls ignored),
    ``hours_with_data`` counts hourly rows, and the first and last times are
    the least and greatest of the hours'.
    """
    return hourly.groupBy(bucket_start("hour_start", DAY_SECONDS).alias("day_start"), *keys).agg(
        F.sum("trip_count").alias("daily_trip_count"),
        F.count(F.lit(1)).alias("hours_with_data"),
        F.min("first_trip_time").alias("first_trip_of_day"),
        F.max("last_trip_time").alias("last_trip_of_day"),
    )


def running_totals(series: DataFrame, time_col: str, count_col: str, total_col: str = "running_total") -> DataFrame:
    """Cumulative ``count_col`` in ``time_col`` order.

    Meant for aggregated series (one row per hour or day), whose length is
    bounded by the calendar rather than by the data.
    """
    frame = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(time_col, count_col, F.sum(count_col).over(frame).alias(total_col))


def time_buckets(pickups: DataFrame, seconds_col: str) -> DataFrame:
    """Each instant with its UTC hour and day bucket and their ends."""
    ts = seconds_to_ts(seconds_col)
    hour = bucket_start(ts, HOUR_SECONDS)
    day = bucket_start(ts, DAY_SECONDS)
    return pickups.where(F.col(seconds_col).isNotNull()).select(
        ts.alias("pickup_time"),
        hour.alias("hour_start"),
        F.timestamp_add("HOUR", F.lit(1), hour).alias("hour_end"),
        day.alias("day_start"),
        F.timestamp_add("HOUR", F.lit(24), day).alias("day_end"),
    )
