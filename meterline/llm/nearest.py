"""Approximate nearest neighbours by largest inner product: an inverted multi-index.

Vectors are cut in two halves, each half is quantised with its own centroids, and a pair of centroids is a
cell, so ``K`` centroids a half give ``K * K`` cells. A query walks the cells by summed distance with a
heap until they hold enough vectors, and the vectors in them are ranked by their exact inner product.

An extra component brings all vectors to one length, which makes the largest inner product the smallest
distance. Equal vectors are one entry with the smallest of their ids, so a vector that fills a
third of the table costs as much as any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import checkpoint_root, table_path

SAMPLE = 20_000
CENTROIDS = 128
TRIED = 256
FOUND = 0.95
LEAST_SEEN = 2000
ROUNDS = 12
BLOCK = 2048


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, share: float | None = None, centroids: int = CENTROIDS, sample: int = SAMPLE
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that fits the SQL condition ``is_query``, its ``k`` nearest other rows.

    ``vectors`` has ``vec_id`` and ``embedding``. The score is the inner product in double precision; ties go to the smaller
    ``vec_id``. Vectors that are null, zero, of another length than most, or hold null or non-finite components take no
    part. Centroids are fitted on at most ``sample`` vectors; every vector is indexed.

    A query looks at the given ``share`` of the vectors, and at ``LEAST_SEEN`` at least. Without one, the share is what finds ``FOUND`` of the true
    neighbours within the sample: a few hundredths if the vectors have clusters, over a third if they have none.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
        .withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False)))
    )
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == usual["n"])
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding").checkpoint()
    asked = usable.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("ask"))

    stats = entries.agg(F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).first()
    fitted = _sample(entries, sample)
    index = MultiIndex(fitted, centroids, stats["longest"])
    share = index.share_needed(fitted, k) if share is None else share
    placed = entries.mapInArrow(_placer(index), "row int, col int, vec_id long, embedding array<double>").checkpoint()
    sizes = np.zeros((len(index.halves[0]), len(index.halves[1])), np.int64)
    for cell in placed.groupBy("row", "col").count().collect():  # at most centroids ^ 2 cells
        sizes[cell["row"], cell["col"]] = cell["count"]

    # The cells of one first-half centroid are searched together, in blocks of bounded size on both sides.
    rows = spark.createDataFrame([(i, -(-int(n) // BLOCK)) for i, n in enumerate(sizes.sum(axis=1)) if n], "row int, blocks int")
    # The walk costs far more than its few input bytes tell, so the queries are dealt to many tasks.
    asked = asked.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "ask")
    visits = asked.mapInArrow(_walker(index, sizes, max(LEAST_SEEN, int(share * stats["n"]))), "row int, cols array<int>, ask long, embedding array<double>")
    visits = visits.join(rows, "row").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).checkpoint()
    parts = visits.groupBy("row", "block").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    left = visits.join(parts, ["row", "block"]).withColumn("part", F.pmod(F.xxhash64("ask"), "parts").cast("int"))
    right = (
        placed.join(rows, "row")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .join(parts, ["row", "block"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    key = ["row", "block", "part"]
    found = (
        left.select(*key, "cols", "ask", "embedding")
        .groupBy(*key)
        .cogroup(right.select(*key, "col", "vec_id", "embedding").groupBy(*key))
        .applyInArrow(_ranker(k, sizes.shape[1]), "ask long, far array<double>, vec_id array<long>")
    )
    # One more than asked for, since a query's own row is among its nearest.
    near = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("far", "vec_id"))))
    best = found.groupBy("ask").agg(F.slice(near, 1, k + 1).alias("best"))
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").select("query_id", "ask")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(best, "ask")
        .select("query_id", F.posexplode(others).alias("at", "b"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.far")).alias("score"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id % 20 = 0")


class MultiIndex:
    """The centroids of both halves, and the squared length that all vectors are brought to."""

    def __init__(self, sample: np.ndarray, k: int, longest: float):
        self.longest = longest
        self.halves = tuple(fit_centroids(half, min(k, len(sample))) for half in self.split(sample))

    def split(self, vectors: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Both halves, the second with the component that evens out the lengths; a query has none of it."""
        missing = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))
        middle = vectors.shape[1] // 2
        return vectors[:, :middle], np.column_stack([vectors[:, middle:], missing])

    def place(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The nearest centroid of each half: a vector's row and column in the grid of cells."""
        return [distances(half, c).argmin(axis=1) for half, c in zip(self.split(vectors), self.halves)]

    def share_needed(self, sample: np.ndarray, k: int) -> float:
        """The share of all vectors that a walk must look at to find ``FOUND`` of the ``k`` nearest, tried with ``TRIED`` vectors of the sample."""
        tried, k = sample[:TRIED], min(k, len(sample) - 1)
        if k < 1:
            return 1.0
        nearness = tried @ sample.T
        np.fill_diagonal(nearness, -np.inf)
        nearest = np.argpartition(-nearness, k - 1, axis=1)[:, :k]
        rows, cols = self.place(sample)
        first, second = (distances(half, c) for half, c in zip(self.split(tried, query=True), self.halves))
        far = first[:, rows] + second[:, cols]
        seen = [np.searchsorted(np.sort(f), f[near], side="right") for f, near in zip(far, nearest)]
        return float(np.quantile(np.concatenate(seen), FOUND)) / len(sample)

    def walk(self, query: np.ndarray, sizes: list[list[int]], enough: int) -> dict[int, list[int]]:
        """Columns to look at by row: cells by the summed distance of their centroids, until they hold ``enough`` vectors."""
        near = [distances(half, c)[0] for half, c in zip(self.split(query[None], query=True), self.halves)]
        rows, cols = (np.argsort(d, kind="stable").tolist() for d in near)
        a, b = near[0][rows].tolist(), near[1][cols].tolist()
        heap, cells, held = [(a[0] + b[0], 0, 0)], {}, 0
        while heap and held < enough:
            _, i, j = heap[0]
            # Each pair is entered once: along its row, and down only from the first column.
            if j + 1 < len(b):
                heapq.heapreplace(heap, (a[i] + b[j + 1], i, j + 1))
            else:
                heapq.heappop(heap)
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            if size := sizes[rows[i]][cols[j]]:
                cells.setdefault(rows[i], []).append(cols[j])
                held += size
        return cells


def distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ to.T + (to**2).sum(axis=1)


def fit_centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """``k`` centroids by Lloyd's algorithm from evenly spaced rows; an empty one keeps its place."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(ROUNDS):
        nearest = distances(vectors, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _sample(entries: DataFrame, most: int) -> np.ndarray:
    rows = entries.select("embedding").orderBy(F.xxhash64("vec_id")).limit(most).toPandas()
    return np.stack(rows["embedding"].to_numpy())


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def _placer(index: MultiIndex):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = [pa.array(c, pa.int32()) for c in index.place(_matrix(batch["embedding"]))]
                yield pa.RecordBatch.from_arrays([*cells, batch["vec_id"], batch["embedding"]], names=["row", "col", "vec_id", "embedding"])

    return place


def _walker(index: MultiIndex, sizes: np.ndarray, enough: int):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sizes.tolist()
        for batch in batches:
            if batch.num_rows:
                cells = [index.walk(v, counts, enough) for v in _matrix(batch["embedding"])]
                asks = pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells]))
                row = pa.array([r for c in cells for r in c], pa.int32())
                cols = pa.array([cols for c in cells for cols in c.values()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [row, cols, batch["ask"].take(asks), batch["embedding"].take(asks)], names=["row", "cols", "ask", "embedding"]
                )

    return walk


def _ranker(k: int, n_cols: int):
    """Of one row's cells, the best ``k + 1`` vectors of those each query looks at."""

    def rank(asks: pa.Table, entries: pa.Table) -> pa.Table:
        ask, far, found = [], [], []
        if asks.num_rows and entries.num_rows:
            queries, vectors = _matrix(asks["embedding"]), _matrix(entries["embedding"])
            ids, cols = entries["vec_id"].to_numpy(), entries["col"].to_numpy()
            open_cols = np.zeros((len(queries), n_cols), bool)
            visited = asks["cols"].combine_chunks()
            open_cols[np.repeat(np.arange(len(queries)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()] = True
            rough = np.where(open_cols[:, cols], -(queries @ vectors.T), np.inf)
            # Twice as many as needed go on to the exact score, whose row-wise sums are the same wherever a vector stands.
            most = min(2 * (k + 1), len(vectors))
            top = np.argpartition(rough, most - 1, axis=1)[:, :most]
            for query, near, seen in zip(queries, top, np.isfinite(np.take_along_axis(rough, top, axis=1))):
                near = near[seen]
                score = -(vectors[near] * query).sum(axis=1)
                order = np.lexsort((ids[near], score))[: k + 1]
                far.append(score[order])
                found.append(ids[near][order])
            ask = asks["ask"].to_numpy()
        return pa.table(
            {"ask": pa.array(ask, pa.int64()), "far": pa.array(far, pa.list_(pa.float64())), "vec_id": pa.array(found, pa.list_(pa.int64()))}
        )

    return rank
