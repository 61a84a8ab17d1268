"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["trip_records", "start_messages", "end_messages", "hourly_messages", "daily_messages", "events", "orders"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows_key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows of ``df`` with timestamps as epoch microseconds (any year fits).

    Wall times without a zone are read as UTC; the test session is pinned to UTC.
    """
    cols = [
        F.unix_micros(f.name).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    rows = [tuple(_canon(v) for v in r) for r in df.select(*cols).collect()]
    return df.columns, sorted(rows, key=_rows_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    exprs = [
        f'epoch_us("{c}") AS "{c}"' if str(t) in ("TIMESTAMP", "TIMESTAMP WITH TIME ZONE") else f'"{c}"'
        for c, t in zip(rel.columns, rel.types)
    ]
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    rows = [tuple(_canon(int(v) if type(v).__name__ == "int" else v) for v in r) for r in rows]
    return rel.columns, sorted(rows, key=_rows_key)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    mismatched = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not mismatched, mismatched[:3]
