"""Which records a watermarked window aggregation drops as late.

Records arrive in batches (for instance 10-second slots of broker time). A stream learns
the greatest event time of a batch when the batch ends and applies it from the batch after the next, so the
watermark of a batch is the greatest event time of all batches before the previous one, minus the
allowed delay. A record is dropped when its window ends at or before the watermark; one behind
the watermark whose window is still open counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.timecols import bucket_start_seconds


def late_records(
    records: DataFrame,
    time_col: str,
    batch_col: str,
    window_seconds: int = 3600,
    delay_seconds: int = 10,
) -> DataFrame:
    """Records whose epoch-aligned window had closed when their batch arrived, with its ``watermark``.

    ``time_col`` holds epoch seconds. Records without a time are not late, since they never enter a window, but a batch
    of nothing else is still a batch.
    """
    timed = records.where(F.col(time_col).isNotNull())
    per_batch = records.groupBy(batch_col).agg(F.max(time_col).alias("latest"))
    marks = running_watermark(per_batch, batch_col, "latest", delay_seconds)
    window_end = bucket_start_seconds(time_col, window_seconds) + F.lit(window_seconds)
    return timed.join(marks, batch_col).where(window_end <= F.col("watermark"))


def running_watermark(per_batch: DataFrame, batch_col: str, max_col: str, delay_seconds: int) -> DataFrame:
    """``(batch_col, watermark)`` from one row per batch; the first two batches have no watermark.

    The window runs in one task over one row per batch, whose number the calendar bounds.
    """
    before_previous = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -2)
    return per_batch.select(batch_col, (F.max(max_col).over(before_previous) - F.lit(delay_seconds)).alias("watermark")).where(
        "watermark IS NOT NULL"
    )
