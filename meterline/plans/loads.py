"""The hourly-counts topic loaded hour by hour into one growing table, with its reports and a log of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.reports import REPORT_TIME, hourly_line
from meterline.functions.timecols import HOUR_SECONDS, bucket_start, utc_text
from meterline.functions.wire import HOURLY_SCHEMA
from meterline.operators.latest import read_current, upsert_table
from meterline.operators.loads import load_changes
from meterline.plans.common import hourly_records
from meterline.plans.topics import HOURLY_DECODED_CTE
from meterline.session import run_folder
from meterline.sources.topics import append_text
from meterline.streaming.runner import read_rows

FIELDS = ["trip_count", "first_trip_time", "last_trip_time"]

_JOURNAL = T.StructType(
    [
        T.StructField("load_start", T.TimestampType()),
        *HOURLY_SCHEMA.fields,
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("change", T.StringType()),
        T.StructField("trips_more", T.LongType()),
        T.StructField("entry", T.LongType()),
    ]
)
_APPLIED = T.StructType([T.StructField("entry", T.LongType())])

HOURLY_TABLE_LOADS_SQL = (
    f"WITH {HOURLY_DECODED_CTE}, l AS (SELECT dec.*, date_trunc('hour', timestamp) AS load_start, "
    "partition * 1000000000000 + \"offset\" AS pos FROM dec JOIN (SELECT DISTINCT partition, \"offset\", timestamp FROM hourly_messages) "
    "USING (partition, \"offset\") WHERE hour_start IS NOT NULL), "
    "s AS (SELECT DISTINCT load_start FROM l), "
    # The table after each run, worked out anew from all records up to it.
    "t AS (SELECT s.load_start AS run, hour_start, max(pos) AS pos, arg_max(struct_pack(n := coalesce(trip_count, 0)), pos).n AS n, "
    "max(pos) FILTER (l.load_start < s.load_start) AS old FROM s JOIN l ON l.load_start <= s.load_start GROUP BY ALL) "
    "SELECT run AS load_start, count(*) FILTER (old IS NULL) AS hours_added, count(*) FILTER (pos <> old) AS hours_replaced, "
    "count(*) AS table_hours, CAST(sum(n) AS BIGINT) AS table_trips FROM t GROUP BY run"
)


def hourly_table_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per load of the hourly-counts topic: hours added and replaced, and the table's hours and trips after it.

    The records of one UTC clock hour of broker time are a load. Given the ``root`` of earlier runs, only what is new to their table counts: a load that is
    repeated changes neither table nor reports.

    The table lies under ``root``, with a report line per added or replaced hour and an audit line per load.
    """
    root = root or run_folder(spark, "hourly_table_loads")
    records = hourly_records(spark, data_dir).withColumn("load_start", bucket_start("timestamp", HOUR_SECONDS))
    run_loads(records, root)
    return load_log(spark, root)


def run_loads(records: DataFrame, root: str) -> None:
    """Merge hourly records, each with its ``load_start``, into the table under ``root``.

    The journal is written first, as one entry for all pending loads. Table and reports follow from it, so a run that stopped halfway is finished by the next.
    """
    spark = records.sparkSession
    _apply_last_entry(spark, root)
    journal = read_rows(spark, f"{root}/journal", _JOURNAL)
    changes = load_changes(records, read_current(spark, f"{root}/table"), "hour_start", "load_start", FIELDS)
    seen = journal.select("load_start").distinct().withColumn("seen", F.lit(True))
    news = changes.join(seen, "load_start", "left").where("change IS NOT NULL OR seen IS NULL")
    more = F.when(F.col("change").isNotNull(), F.coalesce("trip_count", F.lit(0)) - F.coalesce("previous.trip_count", F.lit(0)))
    entry = (journal.agg(F.max("entry")).first()[0] or 0) + 1
    rows = news.withColumn("trips_more", F.coalesce(more, F.lit(0))).withColumn("entry", F.lit(entry).cast("long")).select(*_JOURNAL.names)
    # The calendar bounds the journal, so one file holds an entry, which thus is there whole or not at all.
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/journal/entry-{entry:08d}")
    _apply_last_entry(spark, root)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """What each load did, from the journal. Totals run over the loads in one task, one row each."""
    so_far = Window.orderBy("load_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = read_rows(spark, f"{root}/journal", _JOURNAL).groupBy("load_start").agg(
        F.count_if(F.col("change") == "added").alias("hours_added"),
        F.count_if(F.col("change") == "replaced").alias("hours_replaced"),
        F.sum("trips_more").alias("trips_more"),
    )
    return loads.select(
        "load_start",
        "hours_added",
        "hours_replaced",
        F.sum("hours_added").over(so_far).alias("table_hours"),
        F.sum("trips_more").over(so_far).alias("table_trips"),
    )


def _apply_last_entry(spark: SparkSession, root: str) -> None:
    """Bring table and reports up to the journal's last entry, unless they are. Doing so again changes nothing."""
    last = read_rows(spark, f"{root}/journal", _JOURNAL).agg(F.max("entry")).first()[0]
    if last is None or last == read_rows(spark, f"{root}/applied", _APPLIED).agg(F.max("entry")).first()[0]:
        return
    rows = spark.read.schema(_JOURNAL).parquet(f"{root}/journal/entry-{last:08d}")
    changed = rows.where("change IS NOT NULL")
    upsert_table(spark, f"{root}/table", changed, "hour_start", FIELDS)
    # Few rows by the calendar, so each report is sorted in one task.
    hours = changed.fillna(0, ["trip_count"]).select("load_start", "hour_start", hourly_line().alias("line"))
    append_text(hours.coalesce(1).sortWithinPartitions("load_start", "hour_start"), f"{root}/reports/hourly", last)
    total = F.format_string("TABLE_TOTAL: %d trips in %d hours after load %s", "table_trips", "table_hours", utc_text("load_start", REPORT_TIME))
    loads = load_log(spark, root).join(rows.select("load_start").distinct(), "load_start", "left_semi").select("load_start", total.alias("line"))
    append_text(loads.coalesce(1).sortWithinPartitions("load_start"), f"{root}/reports/audit", last)
    spark.createDataFrame([(last,)], _APPLIED).coalesce(1).write.mode("overwrite").parquet(f"{root}/applied/entry-{last:08d}")
