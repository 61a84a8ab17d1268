"""Weekday baselines and the unusual-day detector.

A day is scored against the statistics of its weekday: ``z = |x - mean| /
stddev`` and ``percent_diff = (x - mean) / mean * 100``, with the population
standard deviation and the scored day included in its own baseline. A day
alerts when its weekday has at least ``min_history`` observations, a
positive stddev and ``z`` strictly above ``threshold``.

The baseline can be the whole history, or it can grow batch by batch as
records arrive ("incremental"). The incremental form offers two variances:

* ``exact`` - the true population variance of everything absorbed so far.
* ``collapsed`` - a formula that replaces the earlier observations by ``n0``
  copies of their mean and so forgets their spread; it reproduces alert logs
  produced with that formula:
  ``var = (n0 (m0 - mean)^2 + sum_batch (x - mean)^2) / n``.

Both only need per-weekday prefix sums ordered by batch, so they run as
window frames over the observations - no recursion and no driver state.
Extra ``keys`` (a zone, say) spread the work over more groups than seven.

Observations are counts. The statistics are kept as exact integer sums
(``n``, ``S = sum x``, ``Q = sum x^2`` in 38-digit decimals), and the
variance as an exact fraction ``N / (n^2 M)``. The alert test
``(n x - S)^2 M > t^2 N`` is then decided without rounding, so a z of
exactly 1.5 never alerts by floating-point accident; the printed mean,
stddev, z and percentage are doubles derived from the same sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterline.functions.timecols import weekday_name, weekday_num

ALERT_COLUMNS = [
    "day_start",
    "day_of_week",
    "anomaly_type",
    "actual_trips",
    "expected_trips",
    "stddev",
    "z_score",
    "percent_diff",
    "history_count",
]

DEFAULT_THRESHOLD = 1.5
DEFAULT_MIN_HISTORY = 2

_EXACT = "decimal(38,0)"


def weekday_tags(days: DataFrame, day_col: str = "day_start") -> DataFrame:
    """Add the English weekday name and its number (Sunday = 1) of the UTC day."""
    return days.withColumn("day_of_week", weekday_name(day_col)).withColumn(
        "day_of_week_num", weekday_num(day_col)
    )


def weekday_baseline(tagged: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mean, population stddev and count of ``value_col`` per weekday (and ``keys``)."""
    x = F.col(value_col).cast(_EXACT)
    sums = (
        tagged.where(F.col(value_col).isNotNull())
        .groupBy(*keys, "day_of_week", "day_of_week_num")
        .agg(F.count(value_col).alias("n"), F.sum(x).alias("_s"), F.sum(x * x).alias("_q"))
    )
    n = F.col("n").cast(_EXACT)
    return sums.select(
        *keys,
        "day_of_week",
        "day_of_week_num",
        (F.col("_s").cast("double") / F.col("n")).alias("mean_trips"),
        _stddev(n * F.col("_q") - F.col("_s") * F.col("_s"), n * n).alias("stddev_trips"),
        "n",
    )


def _stddev(num: Column, den: Column) -> Column:
    return F.sqrt(num.cast("double") / den.cast("double"))


def _threshold_fraction(threshold: float) -> Fraction:
    return Fraction(str(threshold)) ** 2


def _score(
    x: Column, n: Column, s: Column, num: Column, scale: Column, threshold: float, min_history: int
) -> dict[str, Column]:
    """Scores of ``x`` against exact statistics.

    ``n`` observations with sum ``s``; variance ``num / (n^2 scale)``. Returns
    the output columns plus ``_alert``, the exact alert decision.
    """
    nd = n.cast(_EXACT)
    xd = x.cast(_EXACT)
    dev = nd * xd - s
    mean = s.cast("double") / n.cast("double")
    std = _stddev(num, nd * nd * scale)
    t2 = _threshold_fraction(threshold)
    alert = (
        (n >= min_history)
        & (num > 0)
        & (dev * dev * scale * F.lit(t2.denominator) > num * F.lit(t2.numerator))
    )
    return {
        "anomaly_type": F.when(dev > 0, F.lit("HIGH")).when(dev < 0, F.lit("LOW")),
        "actual_trips": x.cast("long"),
        "expected_trips": mean,
        "stddev": std,
        "z_score": F.when(num > 0, F.abs(x.cast("double") - mean) / std),
        "percent_diff": F.when(s != 0, (x.cast("double") - mean) / mean * 100.0),
        "history_count": n.cast("long"),
        "_alert": alert,
    }


def whole_history_scores(
    days: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    day_col: str = "day_start",
    threshold: float = DEFAULT_THRESHOLD,
    min_history: int = DEFAULT_MIN_HISTORY,
) -> DataFrame:
    """Score every day against its weekday's whole history, itself included.

    Input is one row per observed day (and ``keys``); rows with a null value
    are skipped. ``z_score`` is null when the stddev is 0, ``percent_diff``
    when the mean is 0, and ``anomaly_type`` when the day equals the mean.
    The extra boolean column ``_alert`` holds the alert decision.
    """
    tagged = weekday_tags(days.where(F.col(value_col).isNotNull()), day_col)
    w = Window.partitionBy(*keys, "day_of_week")
    xd = F.col(value_col).cast(_EXACT)
    stats = tagged.select(
        *keys,
        F.col(day_col).alias("day_start"),
        "day_of_week",
        F.col(value_col).alias("_x"),
        F.count(value_col).over(w).alias("_n"),
        F.sum(xd).over(w).alias("_s"),
        F.sum(xd * xd).over(w).alias("_q"),
    )
    n = F.col("_n").cast(_EXACT)
    num = n * F.col("_q") - F.col("_s") * F.col("_s")
    cols = _score(F.col("_x"), F.col("_n"), F.col("_s"), num, F.lit(1).cast(_EXACT), threshold, min_history)
    return stats.select(*keys, "day_start", "day_of_week", *[c.alias(k) for k, c in cols.items()])


def flag(scores: DataFrame) -> DataFrame:
    """Keep alerting rows and label them ``HIGH`` (above the mean) or ``LOW``."""
    kind = F.when(F.col("anomaly_type") == "HIGH", F.lit("HIGH")).otherwise(F.lit("LOW"))
    return scores.where(F.col("_alert")).withColumn("anomaly_type", kind).drop("_alert")


def whole_history_anomalies(
    days: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    day_col: str = "day_start",
    threshold: float = DEFAULT_THRESHOLD,
    min_history: int = DEFAULT_MIN_HISTORY,
) -> DataFrame:
    """Days unusual for their weekday against the whole history."""
    return flag(whole_history_scores(days, value_col, keys, day_col, threshold, min_history))


def _incremental_sums(
    observations: DataFrame, value_col: str, batch_col: str, keys: Sequence[str], variance: str, day_col: str
) -> DataFrame:
    if variance not in ("exact", "collapsed"):
        raise ValueError("variance must be 'exact' or 'collapsed'")
    obs = weekday_tags(
        observations.where(F.col(value_col).isNotNull() & F.col(day_col).isNotNull()), day_col
    ).withColumn("_xd", F.col(value_col).cast(_EXACT))
    by_weekday = Window.partitionBy(*keys, "day_of_week").orderBy(batch_col)
    upto = by_weekday.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    xd = F.col("_xd")
    out = (
        obs.withColumn("_n", F.count(xd).over(upto))
        .withColumn("_s", F.sum(xd).over(upto))
        .withColumn("_q", F.sum(xd * xd).over(upto))
    )
    n = F.col("_n").cast(_EXACT)
    s = F.col("_s")
    if variance == "exact":
        return out.withColumn("_num", n * F.col("_q") - s * s).withColumn("_scale", F.lit(1).cast(_EXACT))
    before = by_weekday.rangeBetween(Window.unboundedPreceding, -1)
    batch = Window.partitionBy(*keys, "day_of_week", batch_col)
    out = (
        out.withColumn("_n0", F.coalesce(F.count(xd).over(before), F.lit(0)))
        .withColumn("_s0", F.coalesce(F.sum(xd).over(before), F.lit(0).cast(_EXACT)))
        .withColumn("_k", F.count(xd).over(batch))
        .withColumn("_sb", F.sum(xd).over(batch))
        .withColumn("_qb", F.sum(xd * xd).over(batch))
    )
    n0 = F.col("_n0").cast(_EXACT)
    k = F.col("_k").cast(_EXACT)
    s0, sb, qb = F.col("_s0"), F.col("_sb"), F.col("_qb")
    # var = (n0 (m0 - mean)^2 + sum_batch (x - mean)^2) / n, written over n^2 (n0 n):
    # (n s0 - n0 s)^2 + n0 (n^2 qb - 2 n s sb + k s^2).
    spread = (n * s0 - n0 * s) * (n * s0 - n0 * s)
    own = n0 * (n * n * qb - F.lit(2).cast(_EXACT) * n * s * sb + k * s * s)
    collapsed_num = F.when(F.col("_n0") > 0, spread + own).otherwise(n * F.col("_q") - s * s)
    collapsed_scale = F.when(F.col("_n0") > 0, n0 * n).otherwise(F.lit(1).cast(_EXACT))
    return out.withColumn("_num", collapsed_num).withColumn("_scale", collapsed_scale)


def incremental_baseline(
    observations: DataFrame,
    value_col: str,
    batch_col: str,
    keys: Sequence[str] = (),
    variance: str = "exact",
    day_col: str = "day_start",
) -> DataFrame:
    """Weekday statistics as they stand after each arrival batch.

    One row per observation (rows with a null value or day are skipped) with
    ``n``, ``mean_trips`` and ``stddev_trips`` over all observations of its
    weekday in batches up to and including its own. ``batch_col`` orders the
    batches; observations sharing a batch share their statistics.
    """
    sums = _incremental_sums(observations, value_col, batch_col, keys, variance, day_col)
    n = F.col("_n").cast(_EXACT)
    return (
        sums.withColumn("n", F.col("_n").cast("long"))
        .withColumn("mean_trips", F.col("_s").cast("double") / F.col("_n"))
        .withColumn("stddev_trips", _stddev(F.col("_num"), n * n * F.col("_scale")))
    )


def incremental_anomalies(
    observations: DataFrame,
    value_col: str,
    batch_col: str,
    keys: Sequence[str] = (),
    variance: str = "exact",
    day_col: str = "day_start",
    threshold: float = DEFAULT_THRESHOLD,
    min_history: int = DEFAULT_MIN_HISTORY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Alerts a live run raises when observations arrive in ``batch_col`` order.

    Each observation is scored against its weekday's statistics after its own
    batch was absorbed. ``carry`` names extra input columns to keep, such as
    the record's partition and offset.
    """
    sums = _incremental_sums(observations, value_col, batch_col, keys, variance, day_col)
    cols = _score(
        F.col(value_col), F.col("_n"), F.col("_s"), F.col("_num"), F.col("_scale"), threshold, min_history
    )
    scored = sums.select(
        *carry, *keys, F.col(day_col).alias("day_start"), "day_of_week", *[c.alias(k) for k, c in cols.items()]
    )
    return flag(scored)
