"""Global event-time order with gap-free sequence numbers.

A single-partition window would funnel every row through one task. Instead
rows are range-partitioned and sorted by Spark, the sorted layout is frozen
with a reliable checkpoint (so a lost executor cannot re-sample different
range bounds), each partition's row count is taken, and a partition's first
sequence number is the running total of the counts before it. Only the
per-partition counts - one row per partition - are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.session import checkpoint_root

_POSITION_BITS = 33



def event_order() -> list[Column]:
    """Event order: time, then trip id (nulls first), pickup before dropoff, then zone (nulls first)."""
    return [
        F.col("event_time").asc_nulls_first(),
        F.col("trip_id").asc_nulls_first(),
        F.when(F.col("event_type") == "pickup", 0).otherwise(1).asc(),
        F.col("location_id").asc_nulls_first(),
    ]


def number_in_order(df: DataFrame, order: list[Column], seq_col: str = "seq") -> DataFrame:
    """``df`` with a 1-based position ``seq_col`` in ``order``, computed without one-task windows."""
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    numbered = ordered.join(F.broadcast(starts), "_part")
    return numbered.select(
        (F.col("_start") + position + 1).alias(seq_col),
        *[c for c in df.columns],
    )


def first_in_order(df: DataFrame, order: list[Column], k: int, seq_col: str = "seq") -> DataFrame:
    """The ``k`` first rows of ``df`` in ``order`` with their 1-based position.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each task keeps
    its own best ``k`` rows and only those meet in the final step.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(seq_col), *df.columns)
