"""Topic wire formats: decoding rules and encode/decode round trips."""

from __future__ import annotations

import pytest
import datetime

from pyspark.sql import functions as F

from meterline.functions import wire
from meterline.functions.wire import (
    decode_daily,
    decode_hourly,
    decode_trip_start,
    encode_daily,
    encode_hourly,
    encode_trip_event,
)
from meterline.operators import rollups
from tests.compare import spark_rows

UTC = datetime.timezone.utc


def _starts(spark, values):
    rows = [(v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value string, offset long").withColumn("partition", F.lit(0))
    return {r["offset"]: r for r in decode_trip_start(df).select(
        "offset", "trip_id", F.unix_seconds("start_time").alias("t"), "start_location_id"
    ).collect()}


def test_trip_start_decoding_rules(spark):
    got = _starts(
        spark,
        [
            "oops",
            '{"trip_id":1,"time":"x","PULocationID":3}',
            '{"trip_id":1,"time":5,"pulocationid":3,"z":1}',
            None,
            '{"trip_id":1, "time":17619',
            "[]",
            "",
            '{ "time" : 7 , "PULocationID" : 9 , "trip_id" : 2 , "tag":"ü"}',
            '{"trip_id":3,"time":1761955252000,"PULocationID":4}',
        ],
    )
    as_tuple = {k: (r["trip_id"], r["t"], r["start_location_id"]) for k, r in got.items()}
    assert as_tuple[0] == (None, None, None)
    assert as_tuple[1] == (1, None, 3)
    assert as_tuple[2] == (1, 5, None)
    assert as_tuple[3] == (None, None, None)
    assert as_tuple[4] == (None, None, None)
    assert as_tuple[5] == (None, None, None)
    assert as_tuple[6] == (None, None, None)
    assert as_tuple[7] == (2, 7, 9)
    # A time in milliseconds is taken as seconds, as given.
    assert as_tuple[8] == (3, 1761955252000, 4)


def test_offsets_in_text_decode_to_the_same_instant(spark):
    df = spark.createDataFrame(
        [('{"hour_start":"2025-06-01T01:00:00.000+01:00","trip_count":3}', 0),
         ('{"hour_start":"2025-06-01T00:00:00.000Z","trip_count":"3"}', 1)],
        "value string, offset long",
    )
    rows = decode_hourly(df).orderBy("offset").select(F.unix_seconds("hour_start").alias("t"), "trip_count").collect()
    assert rows[0]["t"] == rows[1]["t"] == 1748736000
    assert rows[0]["trip_count"] == 3 and rows[1]["trip_count"] is None


def test_hourly_and_daily_records_round_trip(spark):
    pickups = spark.createDataFrame(
        [(datetime.datetime(2025, 11, 1, 0, 0, 0, tzinfo=UTC),), (datetime.datetime(2025, 11, 1, 0, 59, 59, tzinfo=UTC),),
         (datetime.datetime(2025, 11, 1, 1, 0, 0, tzinfo=UTC),), (datetime.datetime(2025, 11, 2, 23, 30, 0, tzinfo=UTC),)],
        "t timestamp",
    )
    hourly = rollups.hourly_counts(pickups, "t")
    daily = rollups.daily_counts(hourly)
    encoded = encode_hourly(hourly)
    first = encoded.orderBy("key").first()
    assert first["key"] == "2025-11-01 00:00:00"
    assert first["value"] == (
        '{"hour_start":"2025-11-01T00:00:00.000Z","trip_count":2,'
        '"first_trip_time":"2025-11-01T00:00:00.000Z","last_trip_time":"2025-11-01T00:59:59.000Z"}'
    )
    back = decode_hourly(encoded.withColumn("offset", F.lit(0)))
    assert sorted(back.drop("offset").collect()) == sorted(hourly.collect())
    back_days = decode_daily(encode_daily(daily))
    assert sorted(back_days.collect()) == sorted(daily.collect())


def test_trip_events_route_to_their_topic(spark):
    events = spark.createDataFrame(
        [(7, 1738368100, "pickup", 132), (7, 1738369000, "dropoff", 48), (8, None, "pickup", None)],
        "trip_id long, event_time long, event_type string, location_id int",
    )
    got = sorted(tuple(r) for r in encode_trip_event(events).collect())
    assert got == [
        ("trip-end", None, '{"trip_id":7,"time":1738369000,"DOLocationID":48}'),
        ("trip-start", None, '{"trip_id":7,"time":1738368100,"PULocationID":132}'),
        ("trip-start", None, '{"trip_id":8}'),
    ]


@pytest.mark.parametrize(
    "value",
    ['{"trip_id": 1, "time": 5} extra', '{"trip_id": 1, "time": 5}{"trip_id": 2}', '{"trip_id": 1}, {"trip_id": 2}', "{'trip_id': 1}", '[{"trip_id": 1}]', "7", ""],
)
def test_text_that_is_not_one_object_decodes_to_nulls(spark, value):
    """Made-up corrupted values."""
    record = spark.createDataFrame([(value,)], "value string")
    assert tuple(wire.decode_trip_start(record).first()) == (None, None, None)
    assert not record.select(wire.is_json_object("value")).first()[0]


def test_numbers_are_no_instants_and_huge_times_are_null(spark):
    """Made-up values: a number where an instant belongs, and a time that no timestamp holds."""
    hourly = spark.createDataFrame([('{"hour_start": 1748736000, "trip_count": 3}',)], "value string")
    assert wire.decode_hourly(hourly).first()["hour_start"] is None
    start = spark.createDataFrame([('{"trip_id": 1, "time": 1748736000000000}',)], "value string")
    assert tuple(wire.decode_trip_start(start).first()) == (1, None, None)


@pytest.mark.parametrize("second", [1748736000, 253402300800, 1762000000000])
def test_hours_and_days_of_any_year_are_read_back(spark, second):
    """Hours of 2025, of the first second after year 9999, and of a time written in milliseconds."""
    t = F.timestamp_seconds(F.lit(second))
    hour = spark.range(1).select(t.alias("hour_start"), F.lit(3).cast("long").alias("trip_count"), t.alias("first_trip_time"), t.alias("last_trip_time"))
    assert spark_rows(decode_hourly(encode_hourly(hour))) == spark_rows(hour)
    day = rollups.daily_counts(hour)
    assert spark_rows(decode_daily(encode_daily(day))) == spark_rows(day)
