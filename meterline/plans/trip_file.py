"""Batch jobs over the monthly trip file (``trip_records``).

Pickup instants are the pickup wall times read as UTC, in whole epoch
seconds; rows with a null pickup drop out of the counts, exact repeats count
each time, and no date filter applies, so stray days count as days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.reports import daily_lines, hourly_lines
from meterline.functions.timecols import DAY_SECONDS, bucket_start
from meterline.functions.wire import encode_daily, encode_hourly, encode_trip_event
from meterline.operators import anomaly, events, quality, rollups
from meterline.plans.common import trip_path, trip_pickups, write_split
from meterline.session import run_folder
from meterline.sources.tables import trip_scan
from meterline.sources.topics import write_topic

# ---------------------------------------------------------------- reference SQL

# Pickup instants of the trip file in epoch seconds (DuckDB).
_PICKUPS = (
    "p AS (SELECT epoch_us(tpep_pickup_datetime) // 1000000 AS s, PULocationID "
    "FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL)"
)
_HOURS = (
    "h AS (SELECT s - s % 3600 AS hs, count(*) AS trip_count, min(s) AS fs, max(s) AS ls "
    "FROM p GROUP BY s - s % 3600)"
)
_DAYS = (
    "d AS (SELECT hs - hs % 86400 AS ds, CAST(sum(trip_count) AS BIGINT) AS daily_trip_count, "
    "count(*) AS hours_with_data, min(fs) AS ffs, max(ls) AS lls FROM h GROUP BY hs - hs % 86400)"
)


def _alerts_sql(source: str, keys: str = "") -> str:
    """Whole-history weekday alerts over ``source(ds, x{keys})`` (DuckDB)."""
    part = f"PARTITION BY {keys}, wd" if keys else "PARTITION BY wd"
    sel_keys = f"{keys}, " if keys else ""
    return (
        f"t AS (SELECT *, dayname(make_timestamp(ds * 1000000)) AS wd FROM {source}), "
        f"sc AS (SELECT *, avg(x) OVER w AS m, stddev_pop(x) OVER w AS sd, count(*) OVER w AS n, "
        "sum(CAST(x AS HUGEINT)) OVER w AS s1, sum(CAST(x AS HUGEINT) * x) OVER w AS s2 "
        f"FROM t WINDOW w AS ({part})) "
        f"SELECT {sel_keys}make_timestamp(ds * 1000000) AS day_start, wd AS day_of_week, "
        "CASE WHEN x > m THEN 'HIGH' ELSE 'LOW' END AS anomaly_type, CAST(x AS BIGINT) AS actual_trips, "
        "m AS expected_trips, sd AS stddev, abs(x - m) / sd AS z_score, (x - m) / m * 100 AS percent_diff, "
        "n AS history_count FROM sc WHERE n >= 2 AND n * s2 - s1 * s1 > 0 "
        "AND 4 * (n * x - s1) * (n * x - s1) > 9 * (n * s2 - s1 * s1)"
    )


RAW_TRIP_SCAN_SQL = "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM trip_records"

TRIP_EPOCH_SECONDS_SQL = (
    "SELECT epoch_us(tpep_pickup_datetime) // 1000000 AS pickup_time, "
    "epoch_us(tpep_dropoff_datetime) // 1000000 AS dropoff_time, PULocationID, DOLocationID FROM trip_records"
)

EVENT_SUMMARY_SQL = (
    "SELECT 2 * count(*) AS total_events, "
    "min(least(epoch_us(tpep_pickup_datetime) // 1000000, epoch_us(tpep_dropoff_datetime) // 1000000)) "
    "AS first_event_time FROM trip_records"
)

PICKUP_TIME_BUCKETS_SQL = (
    f"WITH {_PICKUPS} SELECT make_timestamp(s * 1000000) AS pickup_time, "
    "make_timestamp((s - s % 3600) * 1000000) AS hour_start, "
    "make_timestamp((s - s % 3600 + 3600) * 1000000) AS hour_end, "
    "make_timestamp((s - s % 86400) * 1000000) AS day_start, "
    "make_timestamp((s - s % 86400 + 86400) * 1000000) AS day_end FROM p"
)

HOURLY_PICKUP_COUNTS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS} SELECT make_timestamp(hs * 1000000) AS hour_start, trip_count, "
    "make_timestamp(fs * 1000000) AS first_trip_time, make_timestamp(ls * 1000000) AS last_trip_time FROM h"
)

DAILY_PICKUP_COUNTS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS}, {_DAYS} SELECT make_timestamp(ds * 1000000) AS day_start, daily_trip_count, "
    "hours_with_data, make_timestamp(ffs * 1000000) AS first_trip_of_day, "
    "make_timestamp(lls * 1000000) AS last_trip_of_day FROM d"
)

HOURLY_RUNNING_TOTALS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS} SELECT make_timestamp(hs * 1000000) AS hour_start, trip_count, "
    "CAST(sum(trip_count) OVER (ORDER BY hs) AS BIGINT) AS running_total FROM h"
)

DAILY_RUNNING_TOTALS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS}, {_DAYS} SELECT make_timestamp(ds * 1000000) AS day_start, daily_trip_count, "
    "CAST(sum(daily_trip_count) OVER (ORDER BY ds) AS BIGINT) AS running_total FROM d"
)

PARTIAL_DAYS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS}, {_DAYS} SELECT make_timestamp(ds * 1000000) AS day_start, daily_trip_count, "
    "hours_with_data, 24 - hours_with_data AS missing_hours FROM d WHERE hours_with_data < 24"
)

OUT_OF_MONTH_DAYS_SQL = (
    f"WITH {_PICKUPS} SELECT make_timestamp((s - s % 86400) * 1000000) AS day_start, count(*) AS trip_count "
    "FROM p WHERE s < epoch(TIMESTAMP '2025-11-01') OR s >= epoch(TIMESTAMP '2025-12-01') GROUP BY s - s % 86400"
)

REPEATED_TRIP_ROWS_SQL = (
    "SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, total_amount, count(*) AS copies "
    "FROM trip_records GROUP BY ALL HAVING count(*) > 1"
)

ZONE_EVENT_COUNTS_SQL = (
    "WITH z AS (SELECT PULocationID AS location_id, 1 AS pu, 0 AS dr FROM trip_records "
    "UNION ALL SELECT DOLocationID, 0, 1 FROM trip_records) "
    "SELECT location_id, CAST(sum(pu) AS BIGINT) AS pickups, CAST(sum(dr) AS BIGINT) AS dropoffs "
    "FROM z GROUP BY location_id"
)

ZONE_HOURLY_PICKUPS_SQL = (
    f"WITH {_PICKUPS} SELECT make_timestamp((s - s % 3600) * 1000000) AS hour_start, PULocationID AS location_id, "
    "count(*) AS trip_count, make_timestamp(min(s) * 1000000) AS first_trip_time, "
    "make_timestamp(max(s) * 1000000) AS last_trip_time FROM p GROUP BY s - s % 3600, PULocationID"
)

ZONE_DAILY_PICKUPS_SQL = (
    f"WITH {_PICKUPS}, zh AS (SELECT s - s % 3600 AS hs, PULocationID AS z, count(*) AS c, min(s) AS fs, "
    "max(s) AS ls FROM p GROUP BY 1, 2) "
    "SELECT make_timestamp((hs - hs % 86400) * 1000000) AS day_start, z AS location_id, "
    "CAST(sum(c) AS BIGINT) AS daily_trip_count, count(*) AS hours_with_data, "
    "make_timestamp(min(fs) * 1000000) AS first_trip_of_day, make_timestamp(max(ls) * 1000000) AS last_trip_of_day "
    "FROM zh GROUP BY hs - hs % 86400, z"
)

TRIP_NULL_QUARANTINE_SQL = (
    "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, "
    "CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time' "
    "WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff_time' "
    "WHEN PULocationID IS NULL THEN 'no_pickup_zone' ELSE 'no_dropoff_zone' END AS reason "
    "FROM trip_records WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL "
    "OR PULocationID IS NULL OR DOLocationID IS NULL"
)

UNUSUAL_TRIP_DAYS_SQL = (
    f"WITH {_PICKUPS}, dd AS (SELECT s - s % 86400 AS ds, count(*) AS x FROM p GROUP BY 1), "
    + _alerts_sql("dd")
)

ZONE_WEEKDAY_ANOMALIES_SQL = (
    f"WITH {_PICKUPS}, dd AS (SELECT PULocationID AS location_id, s - s % 86400 AS ds, count(*) AS x FROM p "
    "WHERE PULocationID IS NOT NULL GROUP BY 1, 2), " + _alerts_sql("dd", "location_id")
)

ZONE_INCREMENTAL_ANOMALIES_SQL = (
    f"WITH {_PICKUPS}, dd AS (SELECT PULocationID AS location_id, s - s % 86400 AS ds, count(*) AS x FROM p "
    "WHERE PULocationID IS NOT NULL GROUP BY 1, 2), "
    "st AS (SELECT *, dayname(make_timestamp(ds * 1000000)) AS wd, count(*) OVER w AS n, avg(x) OVER w AS m, "
    "stddev_pop(x) OVER w AS sd, sum(CAST(x AS HUGEINT)) OVER w AS s1, sum(CAST(x AS HUGEINT) * x) OVER w AS s2 "
    "FROM dd WINDOW w AS (PARTITION BY location_id, dayname(make_timestamp(ds * 1000000)) ORDER BY ds "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT location_id, make_timestamp(ds * 1000000) AS day_start, wd AS day_of_week, "
    "CASE WHEN x > m THEN 'HIGH' ELSE 'LOW' END AS anomaly_type, CAST(x AS BIGINT) AS actual_trips, "
    "m AS expected_trips, sd AS stddev, abs(x - m) / sd AS z_score, (x - m) / m * 100 AS percent_diff, "
    "n AS history_count FROM st WHERE n >= 2 AND n * s2 - s1 * s1 > 0 "
    "AND 4 * (n * x - s1) * (n * x - s1) > 9 * (n * s2 - s1 * s1)"
)

HOURLY_REPORT_LINES_SQL = (
    f"WITH {_PICKUPS}, {_HOURS} SELECT make_timestamp(hs * 1000000) AS hour_start, "
    "'HOURLY_COUNT: Hour ' || strftime(make_timestamp(hs * 1000000), '%Y-%m-%d %H:%M:%S') || '.0 to ' || "
    "strftime(make_timestamp((hs + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') || '.0 - ' || trip_count || "
    "' trips started' AS line FROM h"
)

DAILY_REPORT_LINES_SQL = (
    f"WITH {_PICKUPS}, {_HOURS}, {_DAYS} SELECT make_timestamp(ds * 1000000) AS day_start, "
    "'DAILY_COUNT: Day ' || strftime(make_timestamp(ds * 1000000), '%Y-%m-%d %H:%M:%S') || '.0 to ' || "
    "strftime(make_timestamp((ds + 86400) * 1000000), '%Y-%m-%d %H:%M:%S') || '.0 - ' || daily_trip_count || "
    "' trips started (' || hours_with_data || ' hours with data)' AS line FROM d"
)

HOURLY_COUNT_RECORDS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS} SELECT strftime(make_timestamp(hs * 1000000), '%Y-%m-%d %H:%M:%S') AS key, "
    "'{\"hour_start\":\"' || strftime(make_timestamp(hs * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || "
    "'\",\"trip_count\":' || trip_count || "
    "',\"first_trip_time\":\"' || strftime(make_timestamp(fs * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || "
    "'\",\"last_trip_time\":\"' || strftime(make_timestamp(ls * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || '\"}' "
    "AS value FROM h"
)

DAILY_COUNT_RECORDS_SQL = (
    f"WITH {_PICKUPS}, {_HOURS}, {_DAYS} SELECT strftime(make_timestamp(ds * 1000000), '%Y-%m-%d %H:%M:%S') AS key, "
    "'{\"day_start\":\"' || strftime(make_timestamp(ds * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || "
    "'\",\"daily_trip_count\":' || daily_trip_count || ',\"hours_with_data\":' || hours_with_data || "
    "',\"first_trip_of_day\":\"' || strftime(make_timestamp(ffs * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || "
    "'\",\"last_trip_of_day\":\"' || strftime(make_timestamp(lls * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || '\"}' "
    "AS value FROM d"
)

# ---------------------------------------------------------------- jobs


def raw_trip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four trip columns the jobs use, bound by name, values and types untouched."""
    return trip_scan(spark, trip_path(data_dir))


def trip_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff times as whole epoch seconds, independent of the session zone."""
    return events.trip_epoch_times(trip_scan(spark, trip_path(data_dir)))


def trip_ids_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with a unique, repeatable 64-bit ``trip_id``."""
    return events.trips_with_ids(spark, trip_path(data_dir))


def pickup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pickup event per trip at the pickup instant and zone."""
    return events.pickup_events(events.trips_with_ids(spark, trip_path(data_dir)))


def dropoff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dropoff event per trip at the dropoff instant and zone."""
    return events.dropoff_events(events.trips_with_ids(spark, trip_path(data_dir)))


def trip_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs together, two rows per trip sharing its id."""
    return events.trip_events(events.trips_with_ids(spark, trip_path(data_dir)))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events (two per trip) and the earliest event instant; one row even when empty."""
    return events.event_summary(events.trip_epoch_times(trip_scan(spark, trip_path(data_dir))))


def pickup_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup with its UTC hour and day bucket and their ends."""
    trips = events.trip_epoch_times(trip_scan(spark, trip_path(data_dir)))
    return rollups.time_buckets(trips, "pickup_time")


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_counts(trip_pickups(spark, data_dir), "pickup_time")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_counts(_hourly(spark, data_dir))


def hourly_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per epoch-aligned UTC hour with the first and last pickup time."""
    return _hourly(spark, data_dir)


def daily_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup counts rolled up to UTC days, with the hours that had data."""
    return _daily(spark, data_dir)


def hourly_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative pickups over the hourly series."""
    return rollups.running_totals(_hourly(spark, data_dir), "hour_start", "trip_count")


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative pickups over the daily series."""
    return rollups.running_totals(_daily(spark, data_dir), "day_start", "daily_trip_count")


def partial_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with missing hours; they still enter the weekday baseline."""
    return quality.partial_days(_daily(spark, data_dir))


def out_of_month_days(
    spark: SparkSession, data_dir: str, month_start: str = "2025-11-01", month_end: str = "2025-12-01"
) -> DataFrame:
    """Pickup days outside the file's month, which the daily rollup counts as days of their own."""
    return quality.days_outside(trip_pickups(spark, data_dir), "pickup_time", month_start, month_end)


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows occurring more than once (all twelve columns equal) with their copies."""
    return quality.repeated_rows(spark.read.parquet(trip_path(data_dir)))


def zone_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs per zone, from one scan that splits each trip in two."""
    raw = trip_scan(spark, trip_path(data_dir))
    sides = F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    return (
        raw.select(F.inline(sides))
        .groupBy("location_id")
        .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"))
    )


def _zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    pickups = trip_pickups(spark, data_dir).withColumnRenamed("PULocationID", "location_id")
    return rollups.hourly_counts(pickups, "pickup_time", keys=["location_id"])


def zone_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and UTC hour; a null zone is its own group."""
    return _zone_hourly(spark, data_dir)


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone hourly pickups rolled up to UTC days."""
    return rollups.daily_counts(_zone_hourly(spark, data_dir), keys=["location_id"])


def trip_null_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a null time or zone, with the first missing field as reason.

    The set-aside rows go to a quarantine table in a run folder, and the clean rows,
    which the producer goes on with, to a table beside it.
    """
    bad, clean = quality.split_trip_nulls(trip_scan(spark, trip_path(data_dir)))
    return write_split(bad, clean, "trip_null_quarantine")


def _daily_pickups(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    pickups = trip_pickups(spark, data_dir)
    if keys:
        pickups = pickups.withColumnRenamed("PULocationID", "location_id").where(F.col("location_id").isNotNull())
    return (
        pickups.groupBy(bucket_start("pickup_time", DAY_SECONDS).alias("day_start"), *(keys or []))
        .agg(F.count(F.lit(1)).alias("x"))
    )


def unusual_trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose pickups are unusual for their weekday against the whole history."""
    return anomaly.whole_history_anomalies(_daily_pickups(spark, data_dir), "x").select(*anomaly.ALERT_COLUMNS)


def zone_weekday_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, days unusual for that zone and weekday against the zone's history."""
    days = _daily_pickups(spark, data_dir, keys=["location_id"])
    return anomaly.whole_history_anomalies(days, "x", keys=["location_id"]).select(
        "location_id", *anomaly.ALERT_COLUMNS
    )


def zone_incremental_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the live detector over daily pickups: one day per batch, true variance.

    Each zone-day is scored against that zone's weekday statistics as they
    stood once the day was absorbed, so it shows which zones a live run
    would have flagged and when. The windows run per zone and weekday, which
    spreads the work over hundreds of groups instead of seven.
    """
    days = _daily_pickups(spark, data_dir, keys=["location_id"])
    alerts = anomaly.incremental_anomalies(days, "x", "day_start", keys=["location_id"], variance="exact")
    return alerts.select("location_id", *anomaly.ALERT_COLUMNS)


def hourly_report_lines(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """The hourly report: one line per hour, appended in hour order to the text report at ``report``, or to a new one."""
    lines = hourly_lines(_hourly(spark, data_dir))
    lines.orderBy("hour_start").select("line").write.mode("append").text(report or run_folder(spark, "hourly_report"))
    return lines


def daily_report_lines(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """The daily report: one line per day, appended in day order to the text report at ``report``, or to a new one."""
    lines = daily_lines(_daily(spark, data_dir))
    lines.orderBy("day_start").select("line").write.mode("append").text(report or run_folder(spark, "daily_report"))
    return lines


def hourly_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts encoded as hourly-counts topic records."""
    return encode_hourly(_hourly(spark, data_dir))


def daily_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts encoded as daily-counts topic records."""
    return encode_daily(_daily(spark, data_dir))


def event_replay_schedule(spark: SparkSession, data_dir: str, speed: int = 3600, root: str | None = None) -> DataFrame:
    """Release offsets and slices for replaying the trip events at ``speed`` times real time.

    The schedule is written partitioned by ``slice_id`` with each slice in
    event-time order, so a replaying reader takes the slice folders in
    ascending order. The trip id breaks ties, so range partitioning splits even a
    crowded second, or all events without a time, over several tasks. The events are also published as topic
    records, slice after slice by partition and offset, those without a time last. The schedule itself is returned;
    reading the written folders back would only add a listing of every slice folder.
    """
    trip_events = events.trip_events(events.trips_with_ids(spark, trip_path(data_dir)))
    schedule = events.replay_schedule(trip_events, speed)
    root = root or run_folder(spark, "replay_schedule")
    (
        schedule.repartitionByRange("slice_id", "event_time", "trip_id")
        .sortWithinPartitions("slice_id", "event_time")
        .write.partitionBy("slice_id")
        .parquet(f"{root}/slices")
    )
    in_turn = [F.col("slice_id").asc_nulls_last(), F.col("event_time"), F.col("trip_id")]
    ordered = schedule.repartitionByRange(*in_turn).sortWithinPartitions(*in_turn)
    write_topic(encode_trip_event(ordered), f"{root}/published", None)
    return schedule
