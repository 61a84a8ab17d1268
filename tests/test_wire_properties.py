"""Property: decoding trip-start records ignores field order and white space."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.functions.wire import decode_trip_start

ids = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
times = st.one_of(st.none(), st.integers(min_value=0, max_value=4_000_000_000))
zones = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
records = st.lists(st.tuples(ids, times, zones, st.permutations([0, 1, 2]), st.booleans()), min_size=1, max_size=30)


def render(trip_id, time, zone, order, spaced):
    fields = [("trip_id", trip_id), ("time", time), ("PULocationID", zone)]
    items = [fields[i] for i in order]
    sep = ", " if spaced else ","
    return "{" + sep.join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in items) + "}"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_field_order_and_spacing_do_not_matter(spark, rows):
    data = [(render(*r), i) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "value string, offset long").withColumn("partition", F.lit(0))
    got = {
        r["offset"]: (r["trip_id"], r["t"], r["start_location_id"])
        for r in decode_trip_start(df).select(
            "offset", "trip_id", F.unix_seconds("start_time").alias("t"), "start_location_id"
        ).collect()
    }
    assert got == {i: (r[0], r[1], r[2]) for i, r in enumerate(rows)}
