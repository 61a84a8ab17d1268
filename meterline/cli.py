"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m meterline list
    python -m meterline run unusual_trip_days --data /data/taxi --out /data/out/unusual
    python -m meterline run weekday_anomalies --data /data/taxi --show 20
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import demand, detector, live, loads, producer, streams, topics, trip_file, trips
from meterline.session import build_session

_MODULES = (trip_file, topics, detector, producer, streams, trips, demand, live, loads)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plans modules, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description="Trip traffic analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(app_name=f"meterline-{args.job}", master=args.master)
    result = table[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0
