"""The trie of conversation beginnings: which turns are shared, and what training on each of them once would save.

A node is a distinct sequence of first turns. Rolling hashes name the nodes, so texts are never shuffled. Totals over
subtrees come from time-forward processing. A shard holds whole subtrees, its nodes sorted from the deepest level up, and
each node sends its totals on to its parent through a priority queue, which hands them over when the
parent's turn comes. Neither the sort nor the queue needs the shard to fit in memory.

A subtree is small enough for a shard if its conversations have at most ``SUBTREE`` turns from its root on. The nodes above these
roots are fewer by about that factor. They are treated in the same way with a limit that is greater by the same factor,
and so on, so even a first turn that all conversations share leaves no task with all the nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import checkpoint_root

SUBTREE = 1000
QUEUE_ITEMS = 1_000_000

_ID_BITS = 12
_NODE = ["a", "b"]
_TOTALS = (
    "conv_id long, depth long, a long, b long, parent_a long, parent_b long, n_convs long, is_top boolean, "
    "n_children long, n_leaves long, saved_tokens long"
)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree: int = SUBTREE) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id``: the smallest conversation that starts with the node's turns, its members. ``depth``: how many turns. ``parent_conv_id``: the parent's ``conv_id``, null for
    the root. ``n_convs``: members. ``n_children``. ``n_leaves``: nodes without children in its subtree, itself included. ``saved_tokens``: over its subtree, the
    bytes of each node's last text times its members but one. ``ends_sha256``: digest of the ids of the members that end here, in ascending
    order with commas between.

    Turns are ordered by ``turn``, those without a number first; ties are put in an order that depends on role and text alone. Null roles and texts
    are empty ones, repeated rows are turns of their own, and rows without ``conv_id`` are left out. ``conversations`` may name more conversations by
    ``conv_id``, which have no turns and end at the root. Without any conversation there is no root either.

    One conversation's turns are numbered in one task, which Spark keeps within its memory whatever their number.
    """
    checkpoint_root(turns.sparkSession)
    steps = _steps(turns, conversations).checkpoint()
    nodes = (
        steps.groupBy(*_NODE, "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.sum("turns_on").alias("turns_on"),
            *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "size")],
        )
        .checkpoint()
    )
    most = nodes.agg(F.max("turns_on")).first()[0] or 1
    limits = [subtree]
    while limits[-1] < most:
        limits.append(limits[-1] * subtree)
    placed = nodes.join(_tops(steps, nodes, limits), "conv_id").withColumn(
        "tier", reduce(lambda tier, limit: tier + (F.col("turns_on") > limit).cast("int"), limits[:-1], F.lit(0))
    )
    done: DataFrame | None = None
    for tier in range(len(limits)):
        part = placed.where(F.col("tier") == tier).withColumn("top", F.col("tops")[tier])
        totals = _subtree_totals(part, done).checkpoint()
        done = totals if done is None else done.unionByName(totals)
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        done.join(parents, ["parent_a", "parent_b"], "left")
        .join(_ends(steps), _NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's way through the trie: the node after every turn, from the root on.

    ``a`` and ``b`` name the node. ``turns_on`` counts the conversation's nodes from this one on; ``size`` is the last text's.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("is_turn"),
        "turn",
        F.xxhash64(role, text).alias("h0"),
        F.xxhash64(F.lit(1), text, role).alias("h1"),
        F.octet_length(text).cast("long").alias("size"),
    )
    named = said.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    zero = F.lit(0).cast("long")
    roots = named.distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), *[zero.alias(c) for c in ("h0", "h1", "size")]
    )
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("is_turn", "turn", "h0", "h1")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = said.unionByName(roots).where("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
    # Each turn's hash holds its place, so the XOR of them names the sequence.
    for half in ("h0", "h1"):
        steps = steps.withColumn(half, F.when(F.col("depth") > 0, F.xxhash64("depth", half)).otherwise(zero))
    node = [F.bit_xor(half).over(so_far) for half in ("h0", "h1")]
    steps = steps.select("*", node[0].alias("a"), node[1].alias("b"), (F.count("*").over(conversation) - F.col("depth")).alias("turns_on"))
    above = [F.when(F.col("depth") > 0, F.col(name).bitwiseXOR(F.col(half))) for name, half in (("a", "h0"), ("b", "h1"))]
    return steps.select("conv_id", "depth", "a", "b", above[0].alias("parent_a"), above[1].alias("parent_b"), "size", "turns_on")


def _tops(steps: DataFrame, nodes: DataFrame, limits: list[int]) -> DataFrame:
    """``conv_id, tops``: for each limit, the first node on the conversation's way whose subtree keeps it."""
    large = nodes.where(F.col("turns_on") > limits[0]).select(*_NODE, F.col("turns_on").alias("weight"))
    here = F.struct("depth", *_NODE)
    tops = [F.min(F.when(F.coalesce("weight", F.lit(0)) <= limit, here)) for limit in limits]
    return steps.select("conv_id", "depth", *_NODE).join(large, _NODE, "left").groupBy("conv_id").agg(F.array(*tops).alias("tops"))


def _subtree_totals(part: DataFrame, done: DataFrame | None) -> DataFrame:
    """The nodes of ``part`` with their subtrees' totals; ``done`` are all nodes of smaller subtrees."""
    own = F.col("size") * (F.col("n_convs") - 1)
    sums = ["n_children", "n_leaves", "saved_tokens"]
    if done is None:
        part = part.select("*", *[F.lit(0).cast("long").alias(c) for c in sums])
    else:
        sent = (
            done.where("is_top")
            .groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        )
        part = part.join(sent, _NODE, "left").fillna(0, sums)
    rows = part.select(
        "conv_id",
        "depth",
        *_NODE,
        "parent_a",
        "parent_b",
        "n_convs",
        (F.col("depth") == F.col("top.depth")).alias("is_top"),
        "n_children",
        "n_leaves",
        (F.col("saved_tokens") + own).alias("saved_tokens"),
        F.col("top.a").alias("top_a"),
        F.col("top.b").alias("top_b"),
    )
    shards = rows.repartition("top_a", "top_b").drop("top_a", "top_b").sortWithinPartitions(F.desc("depth"), *_NODE)
    return shards.mapInArrow(_time_forward, _TOTALS)


def _time_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the totals of all nodes below to each node of a shard, whose nodes come from the deepest level up."""
    queue = SpillingQueue()
    for batch in batches:
        columns = {name: batch[name].to_pylist() for name in ("depth", "a", "b", "parent_a", "parent_b", "is_top", "n_children", "n_leaves", "saved_tokens")}
        children, leaves, saved = columns["n_children"], columns["n_leaves"], columns["saved_tokens"]
        for i, (depth, a, b) in enumerate(zip(columns["depth"], columns["a"], columns["b"])):
            place = (-depth, a, b)
            while (head := queue.head()) is not None and head[:3] == place:
                _, _, _, below, tokens = queue.pop()
                children[i] += 1
                leaves[i] += below
                saved[i] += tokens
            leaves[i] = leaves[i] or 1
            if not columns["is_top"][i]:
                queue.push((1 - depth, columns["parent_a"][i], columns["parent_b"][i], leaves[i], saved[i]))
        kept = [batch[name] for name in batch.schema.names[:8]]
        yield pa.RecordBatch.from_arrays([*kept, *[pa.array(c, pa.int64()) for c in (children, leaves, saved)]], names=batch.schema.names)


class SpillingQueue:
    """A priority queue of tuples, least first, that holds at most ``most`` of them in memory.

    What does not fit goes to a nameless temporary file of the task as a sorted run. It vanishes with the task, and a
    repeated task builds its own.
    """

    def __init__(self, most: int = QUEUE_ITEMS):
        self.most, self.items, self.runs = most, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.most:
            run = tempfile.TemporaryFile()
            for spilled in sorted(self.items):
                pickle.dump(spilled, run)
            run.seek(0)
            self.items = []
            self._advance(len(self.runs), run)

    def head(self) -> tuple | None:
        """The least item, which stays."""
        heads = ([self.items[0]] if self.items else []) + ([self.runs[0][0]] if self.runs else [])
        return min(heads, default=None)

    def pop(self) -> tuple:
        """The least item, taken out."""
        if not self.runs or (self.items and self.items[0] <= self.runs[0][0]):
            return heapq.heappop(self.items)
        item, number, run = heapq.heappop(self.runs)
        self._advance(number, run)
        return item

    def _advance(self, number: int, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), number, run))
        except EOFError:
            run.close()


def _ends(steps: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of the nodes where conversations end.

    Ids are joined in blocks that hold a bounded range of them each, and a node's blocks pass through the digest one by one.
    """
    block = F.shiftright("conv_id", _ID_BITS)
    blocks = (
        steps.where("turns_on = 1")
        .groupBy(*_NODE, block.alias("block"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    return blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"].to_pylist()):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], names=["a", "b", "ends_sha256"])
