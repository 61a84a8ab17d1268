"""JSON wire formats of the four topics.

Each topic carries records of ``key`` and ``value`` text. The value schemas
are fixed, never inferred: names are case-sensitive, unknown fields are
ignored, a missing, null or mistyped field decodes to null, and text that is
not one complete JSON object decodes to all nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.timecols import seconds_to_ts, utc_text

TRIP_START_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("PULocationID", T.IntegerType()),
    ]
)

TRIP_END_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("DOLocationID", T.IntegerType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("first_trip_time", T.TimestampType()),
        T.StructField("last_trip_time", T.TimestampType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day_start", T.TimestampType()),
        T.StructField("daily_trip_count", T.LongType()),
        T.StructField("hours_with_data", T.LongType()),
        T.StructField("first_trip_of_day", T.TimestampType()),
        T.StructField("last_trip_of_day", T.TimestampType()),
    ]
)

# Instants on the wire: ISO-8601 with milliseconds and an offset, written in UTC.
JSON_TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

TOPIC_TRIP_START = "trip-start"
TOPIC_TRIP_END = "trip-end"
TOPIC_HOURLY = "hourly-counts"
TOPIC_DAILY = "daily-counts"


def is_json_object(value: Column | str) -> Column:
    """True when ``value`` is one complete JSON object; false for null or other text."""
    value = F.col(value) if isinstance(value, str) else value
    anything = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())), _STRICT)
    return F.coalesce((F.size(anything) == 1) & anything[0].isNotNull() & F.startswith(F.ltrim(value), F.lit("{")), F.lit(False))


def decode(value: Column | str, schema: T.StructType) -> Column:
    """Parse ``value`` text with a fixed schema; null unless the text is one complete JSON object.

    The text is read as the only item of an array, so that anything after the object, a second object
    included, makes the whole text unreadable instead of being ignored. The item's position is calculated,
    as Spark parses a text once for all its fields only if no condition stands before them.
    """
    value = F.col(value) if isinstance(value, str) else value
    items = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), _STRICT)
    return F.get(items, 1 - F.size(items))


def _instant(text: Column) -> Column:
    """An ISO-8601 instant written as text, read as UTC unless it names an offset; null for other text.

    Years after 9999 bear a sign.
    """
    dated = F.when(text.rlike(r"^\s*[+-]?\d{4,}-\d"), F.trim(text))
    return F.when(dated.rlike(r"\d:\d.*([zZ]|[+-]\d{1,2}(:?\d{2})?)$"), dated).otherwise(F.concat(dated, F.lit("Z"))).try_cast("timestamp")


def decode_trip_start(records: DataFrame) -> DataFrame:
    """Typed pickups: ``trip_id``, ``start_location_id``, ``start_time`` plus record columns.

    ``time`` is taken as epoch seconds as given, so a value in milliseconds
    lands far in the future rather than being guessed at.
    """
    d = decode("value", TRIP_START_SCHEMA)
    keep = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    return records.select(
        *keep,
        d["trip_id"].alias("trip_id"),
        d["PULocationID"].alias("start_location_id"),
        seconds_to_ts(d["time"]).alias("start_time"),
    )


def decode_trip_end(records: DataFrame) -> DataFrame:
    """Typed dropoffs: ``trip_id``, ``end_location_id``, ``end_time`` plus record columns."""
    d = decode("value", TRIP_END_SCHEMA)
    keep = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    return records.select(
        *keep,
        d["trip_id"].alias("trip_id"),
        d["DOLocationID"].alias("end_location_id"),
        seconds_to_ts(d["time"]).alias("end_time"),
    )


def decode_fields(value: Column | str, schema: T.StructType) -> dict[str, Column]:
    """The fields of ``value`` by name, with instants accepted only as text: a bare number would pass for one."""
    instants = {f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)}
    text = T.StructType([T.StructField(f.name, T.StringType() if f.name in instants else f.dataType) for f in schema.fields])
    d = decode(value, text)
    return {name: _instant(d[name]) if name in instants else d[name] for name in schema.names}


def _decode_fields(records: DataFrame, schema: T.StructType) -> DataFrame:
    keep = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    return records.select(*keep, *[column.alias(name) for name, column in decode_fields("value", schema).items()])


def decode_hourly(records: DataFrame) -> DataFrame:
    """Hourly-counts records back to typed hourly rows; offsets in the text are honoured."""
    return _decode_fields(records, HOURLY_SCHEMA)


def decode_daily(records: DataFrame) -> DataFrame:
    """Daily-counts records back to typed daily rows; offsets in the text are honoured."""
    return _decode_fields(records, DAILY_SCHEMA)


def _encode(rows: DataFrame, key_col: str, schema: T.StructType) -> DataFrame:
    value = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]), JSON_TIME_OPTIONS)
    return rows.select(utc_text(key_col).alias("key"), value.alias("value"))


def encode_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly rows to records: key ``yyyy-MM-dd HH:mm:ss`` (UTC), value the four fields as JSON."""
    return _encode(hourly, "hour_start", HOURLY_SCHEMA)


def encode_daily(daily: DataFrame) -> DataFrame:
    """Daily rows to records: key ``yyyy-MM-dd HH:mm:ss`` (UTC), value the five fields as JSON."""
    return _encode(daily, "day_start", DAILY_SCHEMA)


def encode_trip_event(events: DataFrame) -> DataFrame:
    """Route events to their topic with a JSON value and a null key.

    Pickups go to ``trip-start`` with ``PULocationID`` and dropoffs to
    ``trip-end`` with ``DOLocationID``; null fields are left out of the JSON.
    """
    is_pickup = F.col("event_type") == F.lit("pickup")
    start_value = F.to_json(
        F.struct(
            F.col("trip_id").alias("trip_id"),
            F.col("event_time").alias("time"),
            F.col("location_id").alias("PULocationID"),
        )
    )
    end_value = F.to_json(
        F.struct(
            F.col("trip_id").alias("trip_id"),
            F.col("event_time").alias("time"),
            F.col("location_id").alias("DOLocationID"),
        )
    )
    return events.select(
        F.when(is_pickup, F.lit(TOPIC_TRIP_START)).otherwise(F.lit(TOPIC_TRIP_END)).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.when(is_pickup, start_value).otherwise(end_value).alias("value"),
    )
