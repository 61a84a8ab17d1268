"""Loads: batches of records merged one after the other into a keyed table, with a journal of what each one changed.

What a load adds or replaces depends only on the records of its key that came before it. So any number of pending
loads are worked out in one pass, and the table ends up as if they had run one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.latest import ORDER_COLUMNS


def load_changes(records: DataFrame, current: DataFrame | None, key: str, load: str, fields: Sequence[str]) -> DataFrame:
    """What each load does to each key: ``load, key, fields, partition, offset, change, previous``.

    A key's row comes from its record with the greatest ``(partition, offset)`` so far. ``change`` is ``added`` if the key is new to the table,
    ``replaced`` if its row now comes from another record, and null if the load has nothing newer; ``previous`` is a struct of the fields before the
    load. ``current`` is the table as earlier loads left it, in the columns of ``records`` but for ``load``. Records without a key are left out.

    A load's records of one key are reduced before the shuffle, so a key has one row per load.
    """
    columns = [key, *fields, *ORDER_COLUMNS]
    position = F.struct(*ORDER_COLUMNS)
    row = F.struct(*ORDER_COLUMNS, *fields)
    best = records.where(F.col(key).isNotNull()).groupBy(load, key).agg(F.max_by(row, position).alias("_r"))
    best = best.select(load, key, "_r")
    if current is not None:
        best = best.unionByName(current.select(*columns).select(F.lit(None).cast(records.schema[load].dataType).alias(load), key, row.alias("_r")))
    before = Window.partitionBy(key).orderBy(F.asc_nulls_first(load)).rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*[F.col("_r")[c] for c in ORDER_COLUMNS])
    held = best.withColumn("_held", F.max_by("_r", place).over(before)).where(F.col(load).isNotNull())
    newer = place > F.struct(*[F.col("_held")[c] for c in ORDER_COLUMNS])
    change = F.when(F.col("_held").isNull(), "added").when(newer, "replaced")
    previous = F.when(F.col("_held").isNotNull(), F.struct(*[F.col("_held")[c].alias(c) for c in fields]))
    return held.select(load, key, *[F.col("_r")[c].alias(c) for c in (*fields, *ORDER_COLUMNS)], change.alias("change"), previous.alias("previous"))
