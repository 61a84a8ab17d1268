"""Parquet trip files and the shared tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.session import table_path

# The four trip columns every job binds by name.
TRIP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet trip file and keep the four columns the jobs use, bound by name.

    Values and types pass through untouched (the times stay
    ``TIMESTAMP_NTZ``), nulls included; column pruning means no other column
    of the file is read.
    """
    return spark.read.parquet(path).select(*TRIP_COLUMNS)
