"""Mixing sources to target weights: exact quotas of blocks, split down a tree onto output shards.

Each source is dealt into blocks by a hash of its documents, and takes as many words as its target
says, in whole blocks. The mix's blocks go to the output shards as if they had been shuffled
together: a tree halves the shards again and again, and at each node the number of blocks
of every source that goes left is drawn from the multivariate hypergeometric distribution. The
leaves then draw disjoint runs of each source's permuted blocks, and a hash shuffles each shard.

Everything but the documents themselves is small: a source has at most ``BLOCKS`` blocks, and a mix has as
many sources as someone gives weights to. All random choices are hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.words import WORD_PATTERN
from meterline.session import checkpoint_root, table_path

BLOCKS = 1024
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARD_LEVELS = 4
BROADCAST_BYTES = 64 << 20


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    The sources, by code point with null last, weigh ``weights`` in turn and share the total size. A target
    stops at ``max_repeats`` times its source; the excess is shared by weight among the others. That
    is one level ``t`` with ``target = min(cap, t * weight)``: taking sources by ``cap / weight``, those before the
    first whose ratio reaches its level are capped.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    return (
        sources.withColumn("weight", F.element_at(listed, (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("capped", F.sum("cap").over(by_ratio) - F.col("cap"))
        .withColumn("weighing", F.sum("weight").over(whole) - F.sum("weight").over(by_ratio) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(whole) - F.col("capped")) / F.col("weighing"))
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("capped", "level"))).over(whole)["level"])
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_levels: int = SHARD_LEVELS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (with ``doc_id, text, source``) plus ``mix``, which replaces a column of that name: a struct of ``size``, ``source_size``, ``target`` and ``shards``.

    ``size`` counts the words of the text, none for a null text. ``shards`` names the output shards, of
    ``2 ^ shard_levels``, that take the document: none to ``max_repeats`` of them. Rows that
    repeat a ``doc_id`` are taken together.
    """
    planned = _planned(docs, weights, max_repeats, shard_levels, seed)
    own = [F.col(f"row.`{c}`") for c in docs.columns if c != "mix"]
    return planned.select(*own, F.struct("size", "source_size", "target", "shards").alias("mix"))


def _planned(docs: DataFrame, weights: Sequence[float], max_repeats: int, shard_levels: int, seed: int) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    sized = docs.select(row.alias("row"), "source", size.alias("size"), block.alias("block"))
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()
    drawn = _drawn_blocks(blocks, weights, max_repeats, seed).checkpoint()
    plan = _deal(drawn, shard_levels, seed).withColumnsRenamed({"source": "of_source", "block": "of_block"}).checkpoint()
    # The plan grows with the sources, not with the texts; while it is small, the texts need not move to meet it.
    row_bytes = F.coalesce(F.octet_length("of_source"), F.lit(0)) + F.size("shards") * 4 + 100
    if (plan.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        plan = F.broadcast(plan)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_levels: int = SHARD_LEVELS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, shard after shard, shuffled within each."""
    copies = _planned(docs, weights, max_repeats, shard_levels, seed).select("row", F.posexplode("shards").alias("copy", "shard"))
    return (
        copies.withColumn("place", F.xxhash64(F.lit(seed), "row.doc_id", "copy"))
        .repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
        .select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    taken = F.col("mix.size") * F.size("mix.shards")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def _drawn_blocks(blocks: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> DataFrame:
    """Per source its sizes, its ``blocks``, and ``drawn``: the blocks that the mix takes, repeats included, permuted.

    All blocks are taken as often as the target allows in full; what is left is filled with further
    blocks in permuted order, skipping those that no longer fit. Blocks that hold over a twentieth of their source come
    first, as they would fit nowhere later; the small ones then fill what they leave.
    """
    order = F.xxhash64(F.lit(seed), "source", "block")
    sources = blocks.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sort_array(F.collect_list(F.struct(order.alias("at"), "block", "words"))).alias("blocks")
    )
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats).select(
        F.col("source").alias("of_source"), "target"
    )
    fill = """aggregate(
        concat(filter(blocks, b -> b.words * 20 > source_size), filter(blocks, b -> b.words * 20 <= source_size)),
        named_struct('left', target - passes * source_size, 'taken', CAST(array() AS array<bigint>)),
        (s, b) -> IF(b.words <= s.left AND b.words > 0,
            named_struct('left', s.left - b.words, 'taken', array_append(s.taken, b.block)), s)).taken"""
    drawn = f"""flatten(array_append(transform(sequence(1, {max_repeats}), p -> IF(p <= passes, blocks.block, CAST(array() AS array<bigint>))), part))"""
    return (
        sources.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("passes", F.expr(f"CAST(IF(source_size > 0, least(floor(target / source_size + 1e-9), {max_repeats}), 0) AS int)"))
        .withColumn("part", F.expr(f"IF(passes < {max_repeats}, {fill}, CAST(array() AS array<bigint>))"))
        .withColumn("drawn", F.expr(drawn))
        .withColumn("drawn", F.expr(f"transform(array_sort(transform(drawn, (b, i) -> struct(xxhash64({seed}, source, b, i) AS at, b AS block))), x -> x.block)"))
        .select("source", "source_size", "target", F.col("blocks.block").alias("blocks"), "drawn")
    )


def _deal(drawn: DataFrame, levels: int, seed: int) -> DataFrame:
    """``source, source_size, target, block, shards`` for every block, its copies dealt to shards by the splitting tree."""
    sources = F.sort_array(F.collect_list(F.struct(F.xxhash64("source").alias("key"), F.size("drawn").cast("long").alias("n"))))
    tree = drawn.agg(sources.alias("s")).select(F.lit(0).alias("node"), F.col("s.key").alias("keys"), F.col("s.n").alias("quotas"))
    for level in range(levels):
        left = F.expr(_left_quotas(f"{seed}, {level}, node"))
        tree = (
            tree.withColumn("left", left)
            .withColumn("right", F.expr("zip_with(quotas, left, (q, l) -> q - l)"))
            .select("keys", "node", F.posexplode(F.array("left", "right")).alias("side", "quotas"))
            .select((F.col("node") * 2 + F.col("side")).alias("node"), "keys", "quotas")
        )
    quota = F.struct("node", F.col("q.quotas").alias("n"))
    shares = (
        tree.select("node", F.explode(F.arrays_zip("keys", "quotas")).alias("q"))
        .groupBy(F.col("q.keys").alias("key"))
        .agg(F.sort_array(F.collect_list(quota)).alias("shares"))
        .select("key", F.expr("flatten(transform(shares, x -> array_repeat(x.node, CAST(x.n AS int))))").alias("to"))
    )
    # Every block once without a shard, so that blocks the mix leaves out stay in the plan.
    places = F.expr(
        """concat(transform(arrays_zip(drawn, to), d -> named_struct('block', d.drawn, 'shard', d.to)),
                  transform(blocks, b -> named_struct('block', b, 'shard', CAST(null AS int))))"""
    )
    return (
        drawn.withColumn("key", F.xxhash64("source"))
        .join(shares, "key")
        .select("source", "source_size", "target", F.explode(places).alias("place"))
        .groupBy("source", "source_size", "target", F.col("place.block").alias("block"))
        .agg(F.sort_array(F.collect_list("place.shard")).alias("shards"))
    )


def _left_quotas(salt: str) -> str:
    """SQL for how many blocks of each source go left when half of a node's blocks do, drawn source by source.

    One draw is hypergeometric: of ``s.total`` blocks, ``e.q`` are of the source and ``s.room`` go left. The weights of
    its values follow from one another by a ratio. The walk covers ten standard deviations around the mean and
    replaces its pick by a value with that value's share of the weight so far, so that each is picked with its exact share.
    """
    mean = "s.room * CAST(e.q AS double) / greatest(s.total, 1)"
    reach = f"(10 * sqrt({mean} + 1) + 1)"
    draw = f"""aggregate(
        sequence(greatest(0L, s.room - s.total + e.q, CAST({mean} - {reach} AS bigint)),
                 least(e.q, s.room, CAST({mean} + {reach} AS bigint))),
        named_struct('w', 1D, 'sum', 0D, 'pick', 0L),
        (a, k) -> named_struct(
            'w', a.w * (e.q - k) * (s.room - k) / ((k + 1D) * (s.total - e.q - s.room + k + 1D)),
            'sum', a.sum + a.w,
            'pick', IF(pmod(xxhash64({salt}, e.i, k), 1073741824) / 1073741824D * (a.sum + a.w) < a.w, k, a.pick)),
        a -> a.pick)"""
    return f"""aggregate(
        transform(quotas, (q, i) -> named_struct('q', q, 'i', i)),
        named_struct('total', aggregate(quotas, 0L, (t, q) -> t + q), 'room', aggregate(quotas, 0L, (t, q) -> t + q) div 2,
                     'out', CAST(array() AS array<bigint>)),
        (s, e) -> transform(array({draw}), x -> named_struct(
            'total', s.total - e.q, 'room', s.room - x, 'out', array_append(s.out, x)))[0],
        s -> s.out)"""
