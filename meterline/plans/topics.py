"""Batch jobs over the topic tables: decoding, counts, validation and upserts.

Trip-start and trip-end records are taken once per ``(partition, offset)``:
identical copies of a record collapse, while an event re-sent under a new
offset counts again, as a consumer of the topic would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.timecols import instant_seconds, weekday_name, weekday_num
from meterline.operators import latest, quality, rollups
from meterline.operators.ordering import event_order, first_in_order, number_in_order
from meterline.plans.common import (
    daily_records,
    end_records,
    hourly_records,
    start_records,
    trip_topic_events,
    write_split,
)
from meterline.session import run_folder
from meterline.sources.tables import read_table

# ---------------------------------------------------------------- reference SQL


def _json_int(path: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(v, '{path}') AS {sql_type}) END"
    )


def _json_instant(path: str) -> str:
    return (
        f"CASE WHEN json_type(v, '{path}') = 'VARCHAR' "
        f"THEN timezone('UTC', TRY_CAST(json_extract_string(v, '{path}') AS TIMESTAMPTZ)) END"
    )


def _objects(table: str, distinct: bool, extra: str = "", name: str = "r") -> str:
    """Records of ``table`` with ``v`` = value when it is one JSON object (DuckDB)."""
    pick = 'DISTINCT ON (partition, "offset") ' if distinct else ""
    return (
        f"{name} AS (SELECT {pick}partition, \"offset\", value{extra}, "
        "CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v "
        f"FROM {table})"
    )


def _trip_topic_decoded(table: str, zone: str, prefix: str, name: str) -> str:
    """Decoded trip-topic records, one per (partition, offset), as CTE ``name`` (DuckDB)."""
    return (
        f"{_objects(table, True, name=name + '_r')}, {name} AS (SELECT value, v, partition, \"offset\", "
        f"{_json_int('$.trip_id', 'BIGINT')} AS trip_id, "
        f"{_json_int('$.' + zone, 'INTEGER')} AS {prefix}_location_id, "
        f"{_json_int('$.time', 'BIGINT')} AS secs FROM {name}_r)"
    )


STARTS_CTE = _trip_topic_decoded("start_messages", "PULocationID", "start", "dec")
ENDS_CTE = _trip_topic_decoded("end_messages", "DOLocationID", "end", "dece")

HOURLY_DECODED_CTE = (
    f"{_objects('hourly_messages', False)}, dec AS (SELECT value, v, partition, \"offset\", "
    f"{_json_instant('$.hour_start')} AS hour_start, {_json_int('$.trip_count', 'BIGINT')} AS trip_count, "
    f"{_json_instant('$.first_trip_time')} AS first_trip_time, "
    f"{_json_instant('$.last_trip_time')} AS last_trip_time FROM r)"
)

DAILY_DECODED_CTE = (
    f"{_objects('daily_messages', False, ', timestamp')}, dec AS (SELECT value, v, partition, \"offset\", timestamp, "
    f"{_json_instant('$.day_start')} AS day_start, {_json_int('$.daily_trip_count', 'BIGINT')} AS daily_trip_count, "
    f"{_json_int('$.hours_with_data', 'BIGINT')} AS hours_with_data, "
    f"{_json_instant('$.first_trip_of_day')} AS first_trip_of_day, "
    f"{_json_instant('$.last_trip_of_day')} AS last_trip_of_day FROM r)"
)

TRIP_START_DECODE_SQL = (
    f"WITH {STARTS_CTE} SELECT partition, \"offset\", trip_id, start_location_id, "
    "make_timestamp(secs * 1000000) AS start_time FROM dec"
)

TRIP_END_DECODE_SQL = (
    f"WITH {ENDS_CTE} SELECT partition, \"offset\", trip_id, end_location_id, "
    "make_timestamp(secs * 1000000) AS end_time FROM dece"
)

HOURLY_MESSAGE_DECODE_SQL = (
    f"WITH {HOURLY_DECODED_CTE} SELECT partition, \"offset\", hour_start, trip_count, first_trip_time, "
    "last_trip_time FROM dec"
)

DAILY_MESSAGE_DECODE_SQL = (
    f"WITH {DAILY_DECODED_CTE} SELECT partition, \"offset\", day_start, daily_trip_count, hours_with_data, "
    "first_trip_of_day, last_trip_of_day FROM dec"
)

DAILY_WEEKDAY_TAGS_SQL = (
    f"WITH {DAILY_DECODED_CTE} SELECT partition, \"offset\", day_start, daily_trip_count, "
    "dayname(day_start) AS day_of_week, CAST(dayofweek(day_start) + 1 AS INTEGER) AS day_of_week_num "
    "FROM dec WHERE day_start IS NOT NULL"
)

START_TOPIC_HOURLY_COUNTS_SQL = (
    f"WITH {STARTS_CTE} SELECT make_timestamp((secs - secs % 3600) * 1000000) AS hour_start, count(*) AS trip_count, "
    "make_timestamp(min(secs) * 1000000) AS first_trip_time, make_timestamp(max(secs) * 1000000) AS last_trip_time "
    "FROM dec WHERE secs IS NOT NULL GROUP BY secs - secs % 3600"
)

START_TOPIC_DAILY_COUNTS_SQL = (
    f"WITH {STARTS_CTE}, h AS (SELECT secs - secs % 3600 AS hs, count(*) AS c, min(secs) AS fs, max(secs) AS ls "
    "FROM dec WHERE secs IS NOT NULL GROUP BY 1) "
    "SELECT make_timestamp((hs - hs % 86400) * 1000000) AS day_start, CAST(sum(c) AS BIGINT) AS daily_trip_count, "
    "count(*) AS hours_with_data, make_timestamp(min(fs) * 1000000) AS first_trip_of_day, "
    "make_timestamp(max(ls) * 1000000) AS last_trip_of_day FROM h GROUP BY hs - hs % 86400"
)

TRIP_END_HOURLY_COUNTS_SQL = (
    f"WITH {ENDS_CTE} SELECT make_timestamp((secs - secs % 3600) * 1000000) AS hour_start, count(*) AS dropoff_count, "
    "make_timestamp(min(secs) * 1000000) AS first_dropoff_time, "
    "make_timestamp(max(secs) * 1000000) AS last_dropoff_time "
    "FROM dece WHERE secs IS NOT NULL GROUP BY secs - secs % 3600"
)

HOURLY_EVENT_COUNTS_SQL = (
    f"WITH {STARTS_CTE}, {ENDS_CTE}, u AS (SELECT secs - secs % 3600 AS hs, 1 AS p, 0 AS d FROM dec "
    "WHERE secs IS NOT NULL UNION ALL SELECT secs - secs % 3600, 0, 1 FROM dece WHERE secs IS NOT NULL) "
    "SELECT make_timestamp(hs * 1000000) AS hour_start, CAST(sum(p) AS BIGINT) AS pickups, "
    "CAST(sum(d) AS BIGINT) AS dropoffs FROM u GROUP BY hs"
)

FIRST_HOURS_CTE = (
    f"{HOURLY_DECODED_CTE}, fh AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hour_start "
    "ORDER BY partition, \"offset\") AS rn FROM dec WHERE hour_start IS NOT NULL) WHERE rn = 1), "
    "days AS (SELECT time_bucket(INTERVAL 1 DAY, hour_start) AS day_start, "
    "CAST(sum(trip_count) AS BIGINT) AS daily_trip_count, count(*) AS hours_with_data, "
    "min(first_trip_time) AS first_trip_of_day, max(last_trip_time) AS last_trip_of_day FROM fh "
    "GROUP BY time_bucket(INTERVAL 1 DAY, hour_start))"
)

HOURLY_TO_DAILY_COUNTS_SQL = f"WITH {FIRST_HOURS_CTE} SELECT * FROM days"

HOURLY_TOPIC_GAPS_SQL = (
    f"WITH {HOURLY_DECODED_CTE}, named AS (SELECT DISTINCT epoch_us(hour_start) AS us FROM dec "
    "WHERE hour_start IS NOT NULL), b AS (SELECT min(us) AS lo, max(us) AS hi FROM named), "
    "g AS (SELECT unnest(range(CAST(ceil(lo / 3600000000.0) AS BIGINT), hi // 3600000000 + 1)) * 3600000000 AS us "
    "FROM b) SELECT make_timestamp(us) AS hour_start, make_timestamp(us - us % 86400000000) AS day_start "
    "FROM g WHERE us NOT IN (SELECT us FROM named)"
)

_TIMELINE = (
    f"WITH {STARTS_CTE}, {ENDS_CTE}, ev AS (SELECT trip_id, secs AS event_time, 'pickup' AS event_type, "
    "start_location_id AS location_id FROM dec WHERE secs IS NOT NULL UNION ALL "
    "SELECT trip_id, secs, 'dropoff', end_location_id FROM dece WHERE secs IS NOT NULL), "
    "o AS (SELECT row_number() OVER (ORDER BY event_time, trip_id NULLS FIRST, "
    "CASE WHEN event_type = 'pickup' THEN 0 ELSE 1 END, location_id NULLS FIRST) AS seq, * FROM ev) "
)

EVENT_TIMELINE_SQL = _TIMELINE + "SELECT seq, trip_id, event_time, event_type, location_id FROM o"

FIRST_EVENTS_SQL = _TIMELINE + "SELECT seq, trip_id, event_time, event_type, location_id FROM o WHERE seq <= 100"

START_MESSAGE_QUARANTINE_SQL = (
    f"WITH {STARTS_CTE} "
    "SELECT partition, \"offset\", value, CASE WHEN v IS NULL THEN 'unparseable' WHEN secs IS NULL THEN 'no_time' "
    "WHEN trip_id IS NULL THEN 'no_trip_id' ELSE 'no_zone' END AS reason FROM dec "
    "WHERE v IS NULL OR secs IS NULL OR trip_id IS NULL OR start_location_id IS NULL"
)

DAILY_MESSAGE_QUARANTINE_SQL = (
    f"WITH {DAILY_DECODED_CTE} "
    "SELECT partition, \"offset\", value, CASE WHEN v IS NULL THEN 'unparseable' WHEN day_start IS NULL "
    "THEN 'no_day' ELSE 'no_count' END AS reason FROM dec "
    "WHERE v IS NULL OR day_start IS NULL OR daily_trip_count IS NULL"
)

DAILY_COUNTS_LATEST_SQL = (
    f"WITH {DAILY_DECODED_CTE} SELECT day_start, daily_trip_count, hours_with_data, first_trip_of_day, "
    "last_trip_of_day FROM (SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY partition DESC, "
    "\"offset\" DESC) AS rn FROM dec WHERE day_start IS NOT NULL) WHERE rn = 1"
)

HOURLY_COUNTS_LATEST_SQL = (
    f"WITH {HOURLY_DECODED_CTE} SELECT hour_start, trip_count, first_trip_time, last_trip_time FROM "
    "(SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY partition DESC, \"offset\" DESC) AS rn "
    "FROM dec WHERE hour_start IS NOT NULL) WHERE rn = 1"
)

# ---------------------------------------------------------------- jobs

HOURLY_FIELDS = ["trip_count", "first_trip_time", "last_trip_time"]
DAILY_FIELDS = ["daily_trip_count", "hours_with_data", "first_trip_of_day", "last_trip_of_day"]


def trip_start_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-start records as typed pickups with an event-time timestamp."""
    return start_records(spark, data_dir).select(
        "partition", "offset", "trip_id", "start_location_id", "start_time"
    )


def trip_end_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-end records as typed dropoffs with an event-time timestamp."""
    return end_records(spark, data_dir).select("partition", "offset", "trip_id", "end_location_id", "end_time")


def hourly_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly-counts records back to typed hourly rows, re-sends included."""
    return hourly_records(spark, data_dir).drop("timestamp")


def daily_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-counts records back to typed daily rows, re-sends included."""
    return daily_records(spark, data_dir).drop("timestamp")


def daily_weekday_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded daily records with the weekday name and number of their UTC day."""
    d = daily_records(spark, data_dir).where(F.col("day_start").isNotNull())
    return d.select(
        "partition",
        "offset",
        "day_start",
        "daily_trip_count",
        weekday_name("day_start").alias("day_of_week"),
        weekday_num("day_start").alias("day_of_week_num"),
    )


def _start_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_counts(start_records(spark, data_dir), "start_time")


def start_topic_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per UTC hour over the whole trip-start topic, open hours included."""
    return _start_hourly(spark, data_dir)


def start_topic_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip-start topic's hourly counts rolled up to UTC days."""
    return rollups.daily_counts(_start_hourly(spark, data_dir))


def trip_end_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoffs per UTC hour from the trip-end topic."""
    return rollups.hourly_counts(
        end_records(spark, data_dir),
        "end_time",
        count_name="dropoff_count",
        first_name="first_dropoff_time",
        last_name="last_dropoff_time",
    )


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs per UTC hour side by side, in one aggregation without a join."""
    both = trip_topic_events(spark, data_dir).where(F.col("event_ts").isNotNull())
    is_pickup = (F.col("event_type") == "pickup").cast("long")
    return both.groupBy(rollups.bucket_start("event_ts", rollups.HOUR_SECONDS).alias("hour_start")).agg(
        F.sum(is_pickup).alias("pickups"), F.sum(F.lit(1) - is_pickup).alias("dropoffs")
    )


def first_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly-counts records, the first in ``(partition, offset)`` order per ``hour_start``."""
    return latest.first_by_key(hourly_records(spark, data_dir), "hour_start", HOURLY_FIELDS)


def hourly_to_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly-counts topic rolled up to UTC days, each hour counted once."""
    return rollups.daily_counts(first_hours(spark, data_dir))


def hourly_topic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing from the hourly-counts topic between its first and last hour."""
    return quality.missing_hours(spark, hourly_records(spark, data_dir))


def _topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        trip_topic_events(spark, data_dir)
        .where(F.col("event_ts").isNotNull())
        .select("trip_id", instant_seconds("event_ts").alias("event_time"), "event_type", "location_id")
    )


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All topic events in global event-time order with a gap-free ``seq``."""
    return number_in_order(_topic_events(spark, data_dir), event_order())


def first_events(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` earliest topic events, as previewed before sending."""
    return first_in_order(_topic_events(spark, data_dir), event_order(), k)


def start_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-start records that cannot feed the hourly count or name no trip, with a reason.

    Failing records go to a quarantine table in a run folder, the others unchanged to a table beside it.
    """
    bad, good = quality.split_start_records(read_table(spark, data_dir, "start_messages"))
    return write_split(bad, good, "start_message_quarantine")


def daily_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-counts records the detector cannot use, with a reason, written to a quarantine table."""
    bad, good = quality.split_daily_records(read_table(spark, data_dir, "daily_messages"))
    return write_split(bad, good, "daily_message_quarantine")


def _upsert_run(spark: SparkSession, updates: DataFrame, key: str, fields: list[str], table: str) -> DataFrame:
    latest.upsert_table(spark, table, updates, key, fields)
    return latest.read_current(spark, table).select(key, *fields)


def daily_counts_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily-counts merged into the table at ``table``, or a new one, keyed by day, the latest record winning."""
    table = table or run_folder(spark, "daily_counts_latest")
    return _upsert_run(spark, daily_records(spark, data_dir), "day_start", DAILY_FIELDS, table)


def hourly_counts_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Hourly-counts merged into the table at ``table``, or a new one, keyed by hour, the latest record winning."""
    table = table or run_folder(spark, "hourly_counts_latest")
    return _upsert_run(spark, hourly_records(spark, data_dir), "hour_start", HOURLY_FIELDS, table)
