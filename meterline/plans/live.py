"""Live views of the topics: whole trips, taxis that stay out, spells of demand in a zone, and days unusual for their recent past.

Each job takes what the topics hold, reports what has ended, and on the same ``root`` goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.wire import decode_trip_end, decode_trip_start
from meterline.plans.detector import OBSERVED_DAYS_CTE
from meterline.plans.topics import ENDS_CTE, STARTS_CTE
from meterline.session import run_folder, table_path
from meterline.sources.topics import read_table_stream
from meterline.streaming import fading, live_trips, stages
from meterline.streaming.carried import CarriedStage


def _first_possible(table: str, decoded: str, name: str) -> str:
    """The first record of each trip that is not later than its own timestamp (DuckDB)."""
    return (
        f"{name} AS (SELECT d.* FROM {decoded} d JOIN (SELECT DISTINCT partition, \"offset\", timestamp FROM {table}) USING (partition, \"offset\") "
        "WHERE trip_id IS NOT NULL AND secs * 1000000 <= epoch_us(timestamp) "
        'QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY partition, "offset") = 1)'
    )


TRIP_WATCH_STREAM_SQL = (
    f"WITH {STARTS_CTE}, {ENDS_CTE}, {_first_possible('start_messages', 'dec', 's')}, {_first_possible('end_messages', 'dece', 'e')}, "
    "j AS (SELECT s.trip_id, start_location_id, end_location_id, s.secs AS a, e.secs AS b, coalesce(e.secs - s.secs BETWEEN 0 AND 21600, false) AS done "
    "FROM s LEFT JOIN e ON s.trip_id = e.trip_id) "
    "SELECT trip_id, CASE WHEN done THEN 'complete' ELSE 'overdue' END AS status, start_location_id, CASE WHEN done THEN end_location_id END AS end_location_id, "
    "make_timestamp(a * 1000000) AS start_time, CASE WHEN done THEN make_timestamp(b * 1000000) END AS end_time, CASE WHEN done THEN b - a END AS duration_seconds "
    "FROM j WHERE done OR a + 21600 < least((SELECT max(secs) FROM s), (SELECT max(secs) FROM e)) - 10"
)

ZONE_DEMAND_SPELLS_SQL = (
    f"WITH {STARTS_CTE}, {_first_possible('start_messages', 'dec', 's')}, "
    "g AS (SELECT start_location_id AS z, secs, CASE WHEN secs - lag(secs) OVER (PARTITION BY start_location_id ORDER BY secs) <= 900 THEN 0 ELSE 1 END AS new FROM s), "
    "n AS (SELECT z, secs, sum(new) OVER (PARTITION BY z ORDER BY secs ROWS UNBOUNDED PRECEDING) AS spell FROM g) "
    "SELECT z AS start_location_id, make_timestamp(min(secs) * 1000000) AS first_trip_time, make_timestamp(max(secs) * 1000000) AS last_trip_time, "
    "count(*) AS trip_count FROM n GROUP BY z, spell HAVING max(secs) + 900 <= (SELECT max(secs) FROM s) - 10"
)

FADING_BASELINE_ALERTS_SQL = (
    f"WITH {OBSERVED_DAYS_CTE}, o AS (SELECT day_start, daily_trip_count AS x, dayname(day_start) AS wd, epoch_us(day_start) // 86400000000 AS d FROM obs), "
    "w AS (SELECT a.day_start, a.wd, a.x, b.x AS y, pow(2, (b.d - a.d) / 56) AS w FROM o a JOIN o b ON a.wd = b.wd AND b.d <= a.d), "
    "m AS (SELECT day_start, sum(w * y) / sum(w) AS m FROM w GROUP BY day_start), "
    "s AS (SELECT day_start, wd, x, m, count(*) AS n, sqrt(sum(w * (y - m) * (y - m)) / sum(w)) AS sd FROM w JOIN m USING (day_start) GROUP BY ALL) "
    "SELECT day_start, wd AS day_of_week, CASE WHEN x > m THEN 'HIGH' ELSE 'LOW' END AS anomaly_type, x AS actual_trips, m AS expected_trips, sd AS stddev, "
    "abs(x - m) / sd AS z_score, (x - m) / m * 100 AS percent_diff, n AS history_count FROM s WHERE n >= 2 AND sd > 0 AND abs(x - m) > 1.5 * sd"
)


def trip_watch_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Finished trips of up to six hours, and taxis still out after that, each once.

    Times later than their own record are impossible and set aside. An overdue trip stays reported as such, even if its dropoff comes after all.
    """
    starts, ends = (read_table_stream(spark, table_path(data_dir, f"{side}_messages")) for side in ("start", "end"))
    events = live_trips.trip_ends(decode_trip_start(starts), "start").unionByName(live_trips.trip_ends(decode_trip_end(ends), "end"))
    stage = CarriedStage(root or run_folder(spark, "trip_watch_stream"), live_trips.watch_step, live_trips.WATCH_STATE, live_trips.WATCH_OUTPUTS)
    stage.run(events, "trip_watch")
    return stage.rows(spark, "trips")


def zone_demand_spells(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs of pickups in a zone that are at most 15 minutes apart, each once when it has ended."""
    starts = read_table_stream(spark, table_path(data_dir, "start_messages"))
    stage = CarriedStage(root or run_folder(spark, "zone_demand_spells"), live_trips.spell_step, live_trips.SPELL_STATE, live_trips.SPELL_OUTPUTS)
    stage.run(live_trips.trip_ends(decode_trip_start(starts), "start"), "demand_spells")
    return stage.rows(spark, "spells")


def fading_baseline_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Days unusual against a weekday baseline that halves with every eight weeks, so that a lasting change soon stops raising alerts."""
    days = stages.daily_observations(read_table_stream(spark, table_path(data_dir, "daily_messages")))
    stage = CarriedStage(root or run_folder(spark, "fading_baseline_alerts"), fading.fading_step, fading.STATE, fading.OUTPUTS)
    stage.run(days, "fading_alerts")
    return stage.rows(spark, "alerts")
