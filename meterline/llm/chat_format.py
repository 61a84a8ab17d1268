"""Chat logs as training texts: snapshots of a conversation collapse into its longest one.

Services log a conversation anew after every turn, so most logged ones are beginnings of longer
ones. Rolling hashes name every beginning of every conversation; those whose whole
hash is a longer one's beginning drop out through an anti-join, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import table_path

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_logged`` of the conversations that begin no longer one.

    Of equal conversations the smallest ``conv_id`` stays, and ``n_logged`` counts them. Turns are
    ordered by ``turn``, those without a number first; repeated rows count once. Only hashes are shuffled.
    """
    content = [F.xxhash64(F.lit(half), "role", F.col("role").isNull(), "text", F.col("text").isNull()) for half in (0, 1)]
    in_order = Window.partitionBy("conv_id").orderBy("turn", "c0", "c1")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The XOR of hashes that hold their turn's place is a hash of the sequence, and rolls on in one step.
    beginnings = (
        turns.select("conv_id", "turn", content[0].alias("c0"), content[1].alias("c1"))
        .distinct()
        .withColumn("n_turns", F.row_number().over(in_order))
        .withColumn("last", F.lead(F.lit(False), 1, True).over(in_order))
        .withColumn("h0", F.bit_xor(F.xxhash64("n_turns", "c0")).over(so_far))
        .withColumn("h1", F.bit_xor(F.xxhash64("n_turns", "c1")).over(so_far))
    )
    key = ["n_turns", "h0", "h1"]
    whole = beginnings.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    return whole.join(beginnings.where("NOT last").select(*key).distinct(), key, "left_anti").select("conv_id", "n_turns", "n_logged")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_logged, text``: one training text for each maximal conversation.

    A turn reads ``<|im_start|>role``, a new line, its text and ``<|im_end|>``; a null role reads ``user``, a null text is empty. Marks
    inside a text lose their bars, so that no text can pose as a turn. A conversation is one row, hence built in one task.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    line = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), said, F.lit(TURN_END))
    content = [F.xxhash64(F.lit(half), "role", F.col("role").isNull(), "text", F.col("text").isNull()) for half in (0, 1)]
    return (
        turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "n_turns", "n_logged")
        .agg(F.array_sort(F.collect_set(F.struct("turn", content[0].alias("c0"), content[1].alias("c1"), line.alias("line")))).alias("lines"))
        .select("conv_id", F.col("n_turns").cast("long"), "n_logged", F.array_join("lines.line", "\n").alias("text"))
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations as training texts, snapshots collapsed."""
    return render_conversations(spark.read.parquet(table_path(data_dir, "conversations")))
