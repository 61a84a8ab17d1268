"""Connected components of a link table, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: every linked node with the smallest node it can reach.

    Each pass hooks a node to the first of itself and its neighbours in a fixed
    pseudo-random order, then rewrites the links between hooks and drops those
    that became loops, so the links shrink geometrically until none is left. Hubs
    are safe: the hook is a minimum, which combines before the shuffle. Every
    pass is checkpointed, so a lost executor costs one pass at most.
    """
    checkpoint_root(links.sparkSession)

    def ranked(column: str):
        return F.struct(F.xxhash64(column).alias("at"), F.col(column).alias("node"))

    live = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct().checkpoint()
    labels = live.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("at"))
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        hooks = (
            both.groupBy("a")
            .agg(F.min(ranked("b")).alias("first"))
            .select("a", F.least(ranked("a"), "first")["node"].alias("hook"))
            .checkpoint()
        )
        live = (
            live.join(hooks, "a")
            .select(F.col("hook").alias("x"), F.col("b").alias("a"))
            .join(hooks, "a")
            .select(F.col("x").alias("a"), F.col("hook").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        labels = labels.join(hooks.select(F.col("a").alias("at"), "hook"), "at", "left").select(
            "node", F.coalesce("hook", "at").alias("at")
        )
    labels = labels.checkpoint()
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
