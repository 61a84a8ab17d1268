"""The weekday detector: golden alerts of the collapsed variance, variants and edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from meterline.operators import anomaly

# Daily trip counts of February 2025 (with 31 January) from a logged run of a
# collapsed-variance detector, one row per week starting on a Friday.
GOLDEN_WEEKS = [
    ("2025-01-31", [29, 148649, 123646, 98476, 119863, 128369, 126082]),
    ("2025-02-07", [138099, 146049, 123431, 108569, 125526, 128920, 142760]),
    ("2025-02-14", [158575, 148473, 113726, 94574, 117355, 123679, 142246]),
    ("2025-02-21", [133980, 141862, 108970, 97348, 115804, 128974, 144052]),
]

# Alerts that detector logged: day, type, actual, mean, stddev, z, percent, history.
GOLDEN_ALERTS = {
    "A": ("2025-02-10", "HIGH", 108569, "99742", "5291", "1.67", "8.9", 4),
    "B": ("2025-02-11", "HIGH", 125526, "119637", "3696", "1.59", "4.9", 4),
    "C": ("2025-02-19", "LOW", 123679, "127486", "2210", "1.72", "-3.0", 4),
    "D": ("2025-02-22", "LOW", 141862, "146258", "2579", "1.70", "-3.0", 4),
    "E": ("2025-02-15", "HIGH", 148473, "141151", "4647", "1.58", "5.2", 4),
    "F": ("2025-02-19", "LOW", 123679, "127486", "2202", "1.73", "-3.0", 4),
    "G": ("2025-02-22", "HIGH", 141862, "138969", "1670", "1.73", "2.1", 4),
    "H": ("2025-02-23", "LOW", 108970, "117443", "4892", "1.73", "-7.2", 4),
}

# Logged runs: first-batch end, value of 1 February (None keeps the table's,
# and keeps 31 January), and the alerts raised when fed as two batches.
GOLDEN_RUNS = [
    ("2025-02-09", None, "ABCD"),
    ("2025-02-08", None, "ABCD"),
    ("2025-02-08", 118558, "ABC"),
    ("2025-02-14", 128219, "EF"),
    ("2025-02-16", 119493, "FGH"),
]


def golden_days(first_february=None):
    rows = []
    for start, counts in GOLDEN_WEEKS:
        first = datetime.date.fromisoformat(start)
        for i, count in enumerate(counts):
            day = first + datetime.timedelta(days=i)
            rows.append((day.isoformat(), count))
    if first_february is not None:
        rows = [(d, first_february if d == "2025-02-01" else c) for d, c in rows if d != "2025-01-31"]
    return rows


def day_frame(spark, rows, split=None):
    df = spark.createDataFrame(rows, "day string, x long").select(
        F.to_timestamp(F.concat("day", F.lit(" 00:00:00Z")), "yyyy-MM-dd HH:mm:ssX").alias("day_start"), "x"
    )
    if split is None:
        return df.withColumn("batch", F.lit(1))
    return df.withColumn("batch", F.when(F.col("day_start") <= F.to_timestamp(F.lit(split + " 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX"), 1).otherwise(2))


def printed(rows):
    """Alerts as the report prints them: rounded half away from zero."""
    out = set()
    for r in rows:
        out.add(
            (
                r["day_start"].strftime("%Y-%m-%d"),
                r["anomaly_type"],
                r["actual_trips"],
                f"{round(r['expected_trips']):.0f}",
                f"{round(r['stddev']):.0f}",
                f"{r['z_score']:.2f}",
                f"{r['percent_diff']:.1f}",
                r["history_count"],
            )
        )
    return out


@pytest.mark.parametrize("split,february,expected", GOLDEN_RUNS)
def test_collapsed_variance_reproduces_logged_alerts(spark, split, february, expected):
    df = day_frame(spark, golden_days(february), split)
    alerts = anomaly.incremental_anomalies(df, "x", "batch", variance="collapsed").collect()
    assert printed(alerts) == {GOLDEN_ALERTS[a] for a in expected}


def test_one_batch_flags_the_same_days_with_either_variance(spark):
    df = day_frame(spark, golden_days())
    expected = {"2025-01-31", "2025-02-06", "2025-02-10", "2025-02-11", "2025-02-19", "2025-02-22"}
    for variance in ("exact", "collapsed"):
        alerts = anomaly.incremental_anomalies(df, "x", "batch", variance=variance).collect()
        assert {r["day_start"].strftime("%Y-%m-%d") for r in alerts} == expected
    whole = anomaly.whole_history_anomalies(df, "x").collect()
    assert {r["day_start"].strftime("%Y-%m-%d") for r in whole} == expected


def test_one_day_per_batch(spark):
    df = day_frame(spark, golden_days()).withColumn("batch", F.unix_seconds("day_start"))
    exact = anomaly.incremental_anomalies(df, "x", "batch", variance="exact").collect()
    assert [(r["day_start"].strftime("%Y-%m-%d"), round(r["stddev"], 2), round(r["z_score"], 2)) for r in exact] == [
        ("2025-02-22", 2738.23, 1.61)
    ]
    collapsed = anomaly.incremental_anomalies(df, "x", "batch", variance="collapsed").collect()
    assert sorted(r["day_start"].strftime("%Y-%m-%d") for r in collapsed) == [f"2025-02-{d}" for d in range(21, 28)]
    assert {round(r["z_score"], 2) for r in collapsed} == {1.73}


def test_final_exact_baseline_does_not_depend_on_batching(spark):
    rows = golden_days()
    finals = []
    for split in (None, "2025-02-09", "2025-02-16"):
        stats = anomaly.incremental_baseline(day_frame(spark, rows, split), "x", "batch", variance="exact")
        last = stats.where(F.col("batch") == stats.agg(F.max("batch")).first()[0])
        finals.append(
            sorted((r["day_of_week"], r["n"], round(r["mean_trips"], 6), round(r["stddev_trips"], 6)) for r in last.select("day_of_week", "n", "mean_trips", "stddev_trips").distinct().collect())
        )
    assert finals[0] == finals[1] == finals[2]


def test_constant_series_single_day_and_exact_threshold_do_not_alert(spark):
    # Made-up counts: four equal Mondays, one lone Tuesday, and Wednesdays 2, 8, 4, 5, 6
    # whose mean is 5 and stddev 2, so 2 and 8 sit at z = 1.5 exactly.
    rows = [("2025-03-03", 10), ("2025-03-10", 10), ("2025-03-17", 10), ("2025-03-24", 10), ("2025-03-04", 7)]
    rows += [("2025-03-05", 2), ("2025-03-12", 8), ("2025-03-19", 4), ("2025-03-26", 5), ("2025-04-02", 6)]
    df = day_frame(spark, rows)
    assert anomaly.whole_history_anomalies(df, "x").count() == 0
    assert anomaly.incremental_anomalies(df, "x", "batch").count() == 0
    scores = {r["day_start"].strftime("%Y-%m-%d"): r for r in anomaly.whole_history_scores(df, "x").collect()}
    assert scores["2025-03-03"]["z_score"] is None and scores["2025-03-03"]["anomaly_type"] is None
    assert scores["2025-03-05"]["z_score"] == pytest.approx(1.5)
