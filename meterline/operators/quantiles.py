"""Exact quantiles per group from counted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def median_and_p90(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, members, n, median, p90`` of groups given as ``keys, value, n``: each value once with its number.

    ``members`` counts all, ``n`` those with a value. ``median`` is the mean of the two middle values if ``n`` is even; ``p90`` the least value
    that 90 % do not exceed. A group has as many rows as it has values, not members.
    """
    group = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        value,
        F.sum("n").over(group.orderBy(F.asc_nulls_last(value))).alias("up_to"),
        F.sum("n").over(group).alias("members"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("n")).otherwise(0)).over(group).alias("valued"),
    )

    def least(condition: str):
        return F.min(F.when(F.expr(condition), F.col(value)))

    median = (least("2 * up_to >= valued") + least("2 * up_to > valued")) / 2
    return ranked.groupBy(*keys, "members", F.col("valued").alias("n")).agg(median.alias("median"), least("10 * up_to >= 9 * valued").alias("p90"))
