"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

A banding index needs many tables, each keyed by several minhashes. Here the
keys of ``m * m`` tables are formed by pairing each of ``m`` left half-keys with
each of ``m`` right half-keys, so ``2 m`` short half-keys do the work of ``m * m``
long keys and about a square root of the minhashes is computed.

Two sets that agree on a share ``s`` of their shingles meet in some table unless all
left or all right half-keys differ, with probability below ``2 (1 - s^w)^m`` for half-keys
of ``w`` minhashes. ``m`` is chosen to keep this below ``MISSED`` at the threshold; it vanishes quickly above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.words import shingle_set
from meterline.session import checkpoint_root, table_path

HALF_WIDTH = 4
MISSED = 0.0005
BLOCK = 512
LONG_SET = 4096
SALTS = 64
COUNTERS = 1 << 20

_SLICE = 4096
_SIGNATURE = "doc_id long, n_shingles long, content binary, lefts array<long>, rights array<long>"


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if ``100 * |intersection| >= percent * |union|`` of their
    sets of ``shingle_words``-word shingles. ``component_id`` is the smallest linked
    ``doc_id``, directly or through others; the document that bears it is kept.
    Texts that are null or have no words link with nothing. Rows without ``doc_id`` link
    with nothing and are kept, with a null component. Rows that repeat a ``doc_id`` are one document.

    Equal sets collapse before any comparison. The rest meet in groups around the
    smallest document of each shared table entry; a group is compared in blocks
    of bounded size, and only a spanning tree of its links leaves a task.
    """
    return _classes(docs, percent, shingle_words).drop("content")


def _classes(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The rows of ``near_duplicates`` with ``content``, the digest of their shingle set."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    half_keys = math.ceil(math.log(MISSED / 2) / math.log(1 - (min(percent, 99) / 100) ** HALF_WIDTH))
    signed = docs.mapInArrow(_signer(shingle_words, half_keys, HALF_WIDTH), _SIGNATURE).checkpoint()
    sets = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "lefts", "rights")).alias("first"))
        .select("content", "first.*")
    )
    lengths = signed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    groups = _groups(sets).join(lengths, "doc_id").checkpoint()
    # Only documents in groups are compared, some of them twice, so their texts are set apart once.
    texts = docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    links = _compare(groups, texts, percent, shingle_words)
    classes = connected_components(links, "a", "b")
    named = (
        sets.select("content", "doc_id")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("content", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(named, "content", "left").select(
        "doc_id",
        "n_shingles",
        "content",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 3-word shingles, 85 % in common."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), percent=85, shingle_words=3)


def without_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` without the documents that near-duplicate another one, of each class the smallest ``doc_id`` stays.

    Rows with equal shingle sets that share a ``doc_id`` become one row. So do those without a ``doc_id``, which go
    altogether if a document with one has the same set. Rows without words have no set to compare; one stays for each ``doc_id``.
    """
    classes = _classes(docs, percent, shingle_words)
    dropped = classes.where("NOT kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return left

    digest = F.udf(lambda text: _digest(shingle_set(text, shingle_words)), "binary")("text")
    single = left.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti")
    again = left.join(repeated, "doc_id", "left_semi").withColumn("_content", digest).dropDuplicates(["doc_id", "_content"])
    unnamed = left.where("doc_id IS NULL").withColumn("_content", digest)
    named = classes.where("doc_id IS NOT NULL AND content IS NOT NULL").select(F.col("content").alias("_content"))
    copies = unnamed.where("_content IS NOT NULL").dropDuplicates(["_content"]).join(named, "_content", "left_anti")
    return single.unionByName(again.drop("_content")).unionByName(copies.drop("_content")).unionByName(unnamed.where("_content IS NULL").drop("_content"))


def _digest(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _signer(shingle_words: int, half_keys: int, half_width: int):
    """Per document: set size, a digest of the set, and its left and right half-keys."""
    n = 2 * half_keys * half_width
    factors = np.random.default_rng(20).integers(1, 2**63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    weights = np.random.default_rng(21).integers(1, 2**63, (2 * half_keys, half_width), dtype=np.uint64) | np.uint64(1)

    def half_key_rows(shingles: np.ndarray) -> np.ndarray:
        least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), _SLICE):
            np.minimum(least, (factors * shingles[at : at + _SLICE]).min(axis=1), out=least)
        # The weights differ by half-key, so a key also says which half-key it is.
        keys = (least.reshape(2 * half_keys, half_width) * weights).sum(axis=1, dtype=np.uint64)
        return (keys ^ (keys >> np.uint64(31))).view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                contents.append(_digest(shingles))
                keys.append(half_key_rows(shingles) if len(shingles) else np.zeros(2 * half_keys, np.int64))
            both = np.array(keys, np.int64).reshape(len(keys), 2, half_keys)
            steps = pa.array(np.arange(0, len(keys) * half_keys + 1, half_keys, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(contents, pa.binary()),
                    pa.ListArray.from_arrays(steps, pa.array(both[:, 0].ravel())),
                    pa.ListArray.from_arrays(steps, pa.array(both[:, 1].ravel())),
                ],
                names=["doc_id", "n_shingles", "content", "lefts", "rights"],
            )

    return sign


def _groups(sets: DataFrame) -> DataFrame:
    """``leader, doc_id``: every document with the smallest documents it shares a table entry with.

    Two documents that meet in a table share that entry's leader, so every candidate
    pair lies within a group. Half-keys that no other document has are
    dropped first; most documents then form no table key at all.
    """
    halves = sets.select(
        "doc_id", F.size("lefts").alias("m"), F.posexplode(F.concat("lefts", "rights")).alias("at", "half")
    ).select("doc_id", (F.col("at") < F.col("m")).alias("left"), "half")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    entries = (
        halves.join(shared, "half")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("left"), F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~F.col("left"), F.col("half"))).alias("rights"),
        )
        .select("doc_id", F.explode("lefts").alias("l"), "rights")
        .select("doc_id", "l", F.explode("rights").alias("r"))
        .select("doc_id", F.xxhash64("l", "r").alias("entry"))
        .checkpoint()
    )
    leaders = entries.groupBy("entry").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return entries.join(leaders, "entry").select("leader", "doc_id").distinct()


def _compare(groups: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links ``a, b`` that connect the linked documents of every group (``leader, doc_id, n_shingles``).

    A group too large for one block is dealt into parts, and each part is compared together
    with the group's leader. Documents that link with it are one class already. The others may still link with any
    document of the group; they are compared only with those that share a rare shingle with them.
    """
    dealt = _dealt(groups)
    own_part = F.when(F.col("doc_id") == F.col("leader"), _up_to("parts")).otherwise(F.array("part"))
    blocks = dealt.select("doc_id", "leader", F.explode(own_part).alias("part"))
    links = _linked(blocks, ["leader", "part"], docs, percent, shingle_words).checkpoint()

    # A leader is the smallest document of its group, so what reaches it within a part has a link to it.
    to_leader = links.select(F.col("a").alias("doc_id"), F.col("b").alias("leader"))
    loose = dealt.where("parts > 1 AND doc_id <> leader").join(to_leader, ["leader", "doc_id"], "left_anti").checkpoint()
    if loose.isEmpty():
        return links
    members = _of_leaders(groups, loose.select("leader").distinct()).select("doc_id", "n_shingles").distinct()
    asking = loose.select("doc_id", F.lit(True).alias("asks")).distinct()
    members = members.join(asking, "doc_id", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))
    rare = _rare_groups(members, docs, percent, shingle_words)

    dealt = _dealt(rare)
    shares = rare.where("asks").groupBy("leader").agg(_blocks_needed().alias("shares"))
    share = F.pmod(F.xxhash64("doc_id", F.lit(2)), "shares").cast("int")
    both = _of_leaders(dealt, shares).withColumn("share", share)
    blocks = (
        both.select("doc_id", "leader", "part", F.explode(_up_to("shares")).alias("share"))
        .union(both.where("asks").select("doc_id", "leader", F.explode(_up_to("parts")).alias("part"), "share"))
        .distinct()
    )
    return links.union(_linked(blocks, ["leader", "part", "share"], docs, percent, shingle_words))


def _up_to(column: str) -> Column:
    return F.sequence(F.lit(0), F.col(column) - 1)


def _blocks_needed() -> Column:
    """How many blocks a group fills; a set of many shingles takes the room of several documents."""
    room = F.greatest(F.lit(1), F.floor(F.col("n_shingles") / LONG_SET))
    return F.ceil(F.sum(room) / BLOCK).cast("int")


def _dealt(groups: DataFrame) -> DataFrame:
    """``groups`` with the number of ``parts`` of each group and the ``part`` of each document."""
    large = groups.groupBy("leader").agg(_blocks_needed().alias("parts")).where("parts > 1")
    return (
        _of_leaders(groups, large, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts").cast("int"))
    )


def _of_leaders(groups: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """``groups`` joined with ``facts`` about a few leaders; the rows of one leader are spread over ``SALTS`` keys."""
    salted = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    return groups.withColumn("salt", salt).join(salted, ["leader", "salt"], how).drop("salt")


def _rare_groups(members: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """``leader, doc_id, n_shingles, asks``: members with the smallest member that shares a rare shingle with them.

    With all shingles in one fixed order, two linked sets always have one in common among the first
    ``n - ceil(n * percent / 100) + 1`` of each, ``n`` being its size. The order here puts rare shingles first, so documents
    that merely hold the same template do not meet, and no link is lost. How common a shingle is need not be exact, so
    it is counted in a table of ``COUNTERS`` numbers. Groups without a document that ``asks`` are left out.
    """
    counted = docs.mapInArrow(_counter(shingle_words), "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["at"].to_numpy()] = counted["n"].to_numpy()
    rare = docs.mapInArrow(_rarest(counts, percent, shingle_words), "doc_id long, rare array<long>")
    held = members.join(rare, "doc_id").select("doc_id", "n_shingles", "asks", F.explode("rare").alias("shingle")).checkpoint()
    leaders = (
        held.groupBy("shingle")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"), F.max("asks").alias("asked"))
        .where("asked AND leader < last")
        .select("shingle", "leader")
    )
    return held.join(leaders, "shingle").select("leader", "doc_id", "n_shingles", "asks").distinct().checkpoint()


def _counter(shingle_words: int):
    """In how many documents of a task the shingles of each counter occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(1):
                np.add.at(counts, _counter_of(shingle_set(text.as_py(), shingle_words)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["at", "n"])

    return count


def _counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _rarest(counts: np.ndarray, percent: int, shingle_words: int):
    """The first shingles of each document in the order of ``counts``, as many as a linked one cannot miss."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                first = len(shingles) - -(-len(shingles) * percent // 100) + 1 if len(shingles) else 0
                rare.append(shingles[np.lexsort((shingles, counts[_counter_of(shingles)]))[:first]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rare, pa.list_(pa.int64()))], names=["doc_id", "rare"])

    return pick


def _linked(blocks: DataFrame, key: list[str], docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links ``a, b`` that span the linked documents of every block, a block being the rows with one ``key``."""
    return (
        blocks.select("doc_id", F.xxhash64(*key).alias("block"))
        .join(docs, "doc_id")
        .repartition("block")
        .sortWithinPartitions("block")
        .select("block", "doc_id", "text")
        .mapInArrow(_linker(percent, shingle_words), "a long, b long")
    )


def _linker(percent: int, shingle_words: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets = None, [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != block:
                    found += spanning_links(ids, sets, percent)
                    block, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text.as_py(), shingle_words))
            yield _link_batch(found)
        yield _link_batch(spanning_links(ids, sets, percent))

    return link


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def spanning_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from each document to the smallest one of its class among these sets."""
    if len(ids) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    common = _intersections(sets, sizes)
    near = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
    links, left = [], np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if not left[start]:
            continue
        left[start] = False
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(near[front].any(axis=0) & left)
            left[front] = False
            links += [(ids[i], ids[start]) for i in front]
    return links


def _intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices over shingles that two sets have."""
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rank = np.cumsum(shared) - 1
    use = shared[columns]
    owners, columns = owners[use], rank[columns[use]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, _SLICE):
        lo, hi = np.searchsorted(columns, [at, at + _SLICE])
        ones = np.zeros((len(sets), min(_SLICE, int(columns[-1]) + 1 - at)), np.float32)
        ones[owners[lo:hi], columns[lo:hi] - at] = 1
        total += (ones @ ones.T).astype(np.int64)
    return total
