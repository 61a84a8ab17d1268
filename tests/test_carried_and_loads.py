"""Stages that carry tables between micro-batches, and repeated loads: restarts, interruptions and laws. Records are made up."""

from __future__ import annotations

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F
from meterline.plans import live, loads, topics
from meterline.sources.topics import read_topic_stream
from meterline.streaming.carried import CarriedStage
from tests.compare import spark_rows

NOON = 1762776000  # 2025-11-10 12:00:00 UTC


def trip_records(spark, pickups, offset=0):
    """Trip-start records from ``(pickup, sent)`` in seconds after noon."""
    rows = [(json.dumps({"trip_id": i, "time": NOON + t, "PULocationID": 1}), i, NOON + sent) for i, (t, sent) in enumerate(pickups, offset)]
    return spark.createDataFrame(rows, "value string, offset long, at long").select(
        F.lit(None).cast("string").alias("key"), "value", F.lit("trip-start").alias("topic"), F.lit(0).alias("partition"), "offset", F.timestamp_seconds("at").alias("timestamp")
    )


def test_interrupted_steps_are_repeated_from_the_same_state(spark, scratch):
    """A running total whose second step fails twice: while it is worked out, and while it is handed on."""
    failures = ["step", "publish"]
    handed_on = {}

    def step(batch, state, keep):
        total = (state["total"].first() or [0])[0] + (batch.count() if batch is not None else 0)
        if total > 2 and failures[:1] == ["step"]:
            raise RuntimeError(failures.pop(0))
        rows = spark.createDataFrame([(total,)], "total long")
        return {"total": rows, "seen": rows}

    def publish(tables, number):
        value = tables["seen"].first()[0]
        if value > 2 and failures[:1] == ["publish"]:
            raise RuntimeError(failures.pop(0))
        handed_on[number] = value

    stage = CarriedStage(f"{scratch}/run", step, {"total": "total long"}, {"seen": "total long"}, publish, closes=True)
    trip_records(spark, [(0, 0), (1, 1)]).write.parquet(f"{scratch}/src/a")
    stage.run(read_topic_stream(spark, f"{scratch}/src"), "totals")
    trip_records(spark, [(2, 2)], offset=2).write.parquet(f"{scratch}/src/b")
    for _ in range(2):
        with pytest.raises(Exception):
            stage.run(read_topic_stream(spark, f"{scratch}/src"), "totals")
    stage.run(read_topic_stream(spark, f"{scratch}/src"), "totals")
    assert handed_on == {0: 2, 1: 2, 2: 3, 3: 3} and not failures


def test_repeated_and_split_loads_leave_one_table(spark, sf0001, scratch):
    root = f"{scratch}/loads"
    records = loads.hourly_records(spark, sf0001).withColumn("load_start", F.date_trunc("day", "timestamp"))
    middle = records.select(F.expr("percentile(unix_seconds(load_start), 0.5)")).first()[0]
    loads.run_loads(records.where(F.unix_seconds("load_start") < middle), root)
    first = spark_rows(loads.load_log(spark, root))
    loads.run_loads(records, root)
    log = spark_rows(loads.load_log(spark, root))
    assert log[1][: len(first[1])] == first[1] and len(log[1]) > len(first[1])
    reports = {name: spark.read.option("recursiveFileLookup", "true").text(f"{root}/reports/{name}").count() for name in ("hourly", "audit")}
    assert reports == {"hourly": sum(r[1] + r[2] for r in log[1]), "audit": len(log[1])}
    versions = loads.read_current(spark, f"{root}/table").inputFiles()
    loads.run_loads(records, root)
    assert spark_rows(loads.load_log(spark, root)) == log
    assert loads.read_current(spark, f"{root}/table").inputFiles() == versions
    table = loads.read_current(spark, f"{root}/table").select("hour_start", *loads.FIELDS)
    assert spark_rows(table) == spark_rows(topics.hourly_counts_latest(spark, sf0001))


@pytest.mark.parametrize("job", [live.trip_watch_stream, live.zone_demand_spells])
def test_split_runs_report_the_same_trips_and_spells(spark, scratch, job):
    """Made-up trips in time order: most end within minutes, some after hours, some never; re-sends follow at once."""
    rng = random.Random(6)
    data = {"start": [], "end": []}
    for trip, t in enumerate(range(0, 90_000, 150)):
        quiet = 1200 * (t // 9000)
        data["start"] += [(trip, t + quiet, trip % 3 or None)] * rng.choice([1, 1, 2])
        if rng.random() < 0.9:
            data["end"].append((trip, t + quiet + rng.choice([0, 600, 21_600, 21_601, 30_000]), 5))
    for side, zone in (("start", "PULocationID"), ("end", "DOLocationID")):
        data[side] = [
            (json.dumps({"trip_id": trip, "time": NOON + t, zone: place}), i, NOON + t + 1) for i, (trip, t, place) in enumerate(sorted(data[side], key=lambda e: e[1]))
        ]

    def publish(folder, since, until):
        for side, rows in data.items():
            part = [r for r in rows if since <= r[2] - NOON < until]
            records = spark.createDataFrame(part, "value string, offset long, at long").selectExpr(
                "CAST(NULL AS string) AS key", "value", f"'trip-{side}' AS topic", "0 AS partition", "offset", "timestamp_seconds(at) AS timestamp"
            )
            records.write.mode("append").parquet(f"{folder}/{side}_messages.parquet")

    publish(f"{scratch}/whole", 0, 1_000_000)
    whole = spark_rows(job(spark, f"{scratch}/whole"))
    for since, until in ((0, 31_000), (31_000, 31_200), (31_200, 70_000), (70_000, 1_000_000)):
        publish(f"{scratch}/parts", since, until)
        got = spark_rows(job(spark, f"{scratch}/parts", f"{scratch}/run"))
    assert len(whole[1]) > 8 and got == whole


def test_a_lasting_change_stops_raising_alerts(spark, scratch):
    """Made-up days: traffic doubles for good after a year. Days that arrive in parts give the same alerts."""
    rng = random.Random(8)
    days = [(d, (1000 if d < 364 else 2000) + rng.randrange(40)) for d in range(728)]

    def publish(folder, part):
        rows = [(json.dumps({"day_start": f"{day}", "daily_trip_count": n}), i) for i, n, day in part]
        spark.createDataFrame(rows, "value string, offset long").selectExpr(
            "CAST(NULL AS string) AS key", "value", "'daily-counts' AS topic", "0 AS partition", "offset", "timestamp_seconds(offset) AS timestamp"
        ).write.mode("append").parquet(f"{folder}/daily_messages.parquet")

    dated = [(d, n, (datetime.date(2024, 1, 1) + datetime.timedelta(d)).isoformat() + "T00:00:00.000Z") for d, n in days]
    publish(f"{scratch}/whole", dated)
    whole = spark_rows(live.fading_baseline_alerts(spark, f"{scratch}/whole"))
    for start, stop in ((0, 10), (10, 400), (400, 728)):
        publish(f"{scratch}/parts", dated[max(start - 5, 0) : stop])
        got = spark_rows(live.fading_baseline_alerts(spark, f"{scratch}/parts", f"{scratch}/run"))
    assert got == whole
    high = [r for r in whole[1] if r[2] == "HIGH" and r[3] > 1900]
    change = int(datetime.datetime(2024, 12, 30, tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)
    week = 7 * 86_400 * 1_000_000
    assert {(r[0] - change) // week for r in high} >= {0, 1} and max(r[0] for r in high) < change + 12 * week
