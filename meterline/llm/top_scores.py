"""Exact top-k search by inner product with MaxScore.

Rows are lists of weighted terms: words with counts, or the components of a vector. A shard keeps an inverted list for each term. The
greatest share that a term can add to a query's score bounds it, and once ``k`` scores are known, the terms whose bounds together stay
below the least of them are non-essential: no row can get among the best by these alone. A query goes through the lists of its essential
terms, and looks up the others only for rows that can still get there. The shards' best rows are merged at last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import checkpoint_root, table_path

SHARD_ROWS = 16_384
QUERY_ROWS = 4096
TOGETHER = 128
SCALE = 64

_TERMS = "array<struct<term:long,weight:long>>"


def top_scores(queries: DataFrame, rows: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``ask, place, score, id``: for each of ``queries`` (``ask, terms``), the ``k`` best of ``rows`` (``id, terms``).

    ``terms`` lists structs of ``term`` and ``weight``, each term once, both whole numbers. A score is the sum over common terms of the weights'
    products, exact while such sums stay below 2 ** 53. ``place`` counts from 1; ties go to the smaller ``id``. If there are fewer
    than ``k`` rows, all of them are returned, those without a common term too. Both sides are searched in blocks of bounded size.
    """
    shards, parts = (-(-frame.count() // size) for frame, size in ((rows, shard_rows), (queries, QUERY_ROWS)))
    if not shards or not parts:
        return rows.sparkSession.createDataFrame([], "ask long, place int, score long, id long")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one_of(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(count)).cast("int")

    key = ["shard", "part"]
    asked = queries.select("ask", "terms", one_of("ask", parts).alias("part"), all_of(shards).alias("shard"))
    searched = rows.select("id", "terms", one_of("id", shards).alias("shard"), all_of(parts).alias("part"))
    found = (
        asked.groupBy(*key)
        .cogroup(searched.groupBy(*key))
        .applyInArrow(_searcher(k), "ask long, best array<struct<score:long,id:long>>")
        .select("ask", F.inline("best"))
    )
    best_first = Window.partitionBy("ask").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k).select("ask", "place", "score", "id")


def best_vectors(vectors: DataFrame, is_query: str, k: int = 20, scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that fits the SQL condition ``is_query``, the ``k`` other rows with the highest scores.

    ``vectors`` has ``vec_id`` and ``embedding``. A component ``x`` counts as the whole number ``floor(scale * x)``, and a score is the inner product of
    these; ties go to the smaller ``vec_id``. Vectors that are null or hold null or non-finite components take no part, nor do rows without
    ``vec_id``; of vectors of different length the common components count. Repeated rows are one; rows that share a ``vec_id`` but not
    the vector are searched each for itself, and never find one another.

    Equal vectors are searched once, and only the smallest ``k + 1`` ids among them are rows to be found, since no query can
    rank more: one vector that fills a third of the table costs as much as any other.
    """
    checkpoint_root(vectors.sparkSession)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x, i: F.struct(i.cast("long").alias("term"), F.floor(x * scale).alias("weight")))
    usable = (
        vectors.where("vec_id IS NOT NULL")
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.filter(whole, lambda t: t["weight"] != 0).cast(_TERMS).alias("terms"),
            F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
        )
        .distinct()
        .checkpoint()
    )
    copies = Window.partitionBy("terms").orderBy("vec_id")
    rows = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select(F.col("vec_id").alias("id"), "terms").checkpoint()
    # Rows may share an id, so a query is named by its vector too.
    asked = usable.where("asks").groupBy("terms").agg(F.min("vec_id").alias("ask")).select(F.xxhash64("ask", "terms").alias("ask"), "terms").checkpoint()
    # One more than asked for, since a query's own row may be among its best.
    best = top_scores(asked, rows, k + 1).groupBy("ask").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("best"))
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "terms").join(asked, "terms").select("query_id", "ask")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    return (
        queries.join(best, "ask")
        .select("query_id", F.posexplode(others).alias("at", "b"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("vec_id"), "b.score")
    )


def best_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring others of every twentieth embedding."""
    return best_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id % 20 = 0")


class Shard:
    """The inverted lists of some rows, which are numbered by ascending id.

    The lists of terms that most rows have are kept as columns with a weight for every row, the others as row numbers and weights.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        number = np.empty(len(ids), np.int64)
        number[order] = np.arange(len(ids))
        row = np.repeat(number, sizes)
        by_term = np.lexsort((row, terms))
        names, starts = np.unique(terms[by_term], return_index=True)
        self.lists, self.column_of, self.bounds, columns = {}, {}, {}, []
        for name, at in zip(names.tolist(), np.split(by_term, starts[1:]) if len(names) else []):
            rows, values = row[at], weights[at].astype(float)
            self.bounds[name] = min(values.min(), 0.0), max(values.max(), 0.0)
            if 2 * len(rows) > len(ids):
                self.column_of[name] = len(columns)
                columns.append(np.zeros(len(ids)))
                columns[-1][rows] = values
            else:
                self.lists[name] = rows, values
        self.columns = np.array(columns).reshape(-1, len(ids))

    def best(self, queries: list[list[tuple[int, int]]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of the ``k`` best rows for each query of terms and weights, best first."""
        queries = [[(t, w) for t, w in query if t in self.bounds] for query in queries]
        # What the terms of a query from each one on can add at most, those that can add most first.
        rests = []
        for query in queries:
            bounds = [max(w * self.bounds[t][0], w * self.bounds[t][1]) for t, w in query]
            order = sorted(range(len(query)), key=bounds.__getitem__, reverse=True)
            query[:] = [query[i] for i in order]
            rests.append(np.append(np.cumsum([bounds[i] for i in order[::-1]])[::-1], 0.0))
        halves = [len(query) // 2 for query in queries]
        scores = self._traverse([query[:half] for query, half in zip(queries, halves)])
        least = [self._threshold(row, query[half:], k) for row, query, half in zip(scores, queries, halves)]
        # Non-essential terms stay below the threshold together. Looking them up pays once they stay well below it.
        cuts = [max(half, int((rest >= low / 3).sum()) if low > 0 else len(query)) for query, half, rest, low in zip(queries, halves, rests, least)]
        scores += self._traverse([query[half:cut] for query, half, cut in zip(queries, halves, cuts)])
        return [self._finish(row, query[cut:], rest[cut:], low, k) for row, query, cut, rest, low in zip(scores, queries, cuts, rests, least)]

    def _traverse(self, parts: list[list[tuple[int, int]]]) -> np.ndarray:
        """What the given terms of each query add to every row's score."""
        weights = np.zeros((len(parts), len(self.columns)))
        for number, part in enumerate(parts):
            for term, weight in part:
                if term in self.column_of:
                    weights[number, self.column_of[term]] = weight
        scores = weights @ self.columns
        for row, part in zip(scores, parts):
            for term, weight in part:
                if term in self.lists:
                    rows, values = self.lists[term]
                    row[rows] += weight * values
        return scores

    def _threshold(self, scores: np.ndarray, terms: list[tuple[int, int]], k: int) -> float:
        """The least of ``k`` full scores, of rows that lead so far; none if there are fewer rows."""
        if len(scores) <= k:
            return -np.inf
        leading = np.argpartition(scores, len(scores) - k)[-k:]
        return sum((weight * self._look_up(term, leading) for term, weight in terms), scores[leading]).min()

    def _finish(self, scores: np.ndarray, terms: list[tuple[int, int]], rest: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Look up the last terms for the rows that can still reach the ``least`` score, and rank these."""
        live = np.flatnonzero(scores + rest[0] >= least)
        full = scores[live]
        for (term, weight), after in zip(terms, rest[1:]):
            full += weight * self._look_up(term, live)
            able = full + after >= least
            live, full = live[able], full[able]
        top = np.lexsort((live, -full))[:k]
        return full[top], self.ids[live[top]]

    def _look_up(self, term: int, wanted: np.ndarray) -> np.ndarray:
        """The weights of the ``wanted`` rows for a term, zero for those without it."""
        if term in self.column_of:
            return self.columns[self.column_of[term], wanted]
        rows, values = self.lists[term]
        at = np.minimum(np.searchsorted(rows, wanted), len(rows) - 1)
        return np.where(rows[at] == wanted, values[at], 0.0)


def _searcher(k: int):
    def search(asks: pa.Table, rows: pa.Table) -> pa.Table:
        ask, found = [], []
        if asks.num_rows and rows.num_rows:
            shard = Shard(rows["id"].to_numpy(), *_terms_of(rows["terms"]))
            sizes, terms, weights = _terms_of(asks["terms"])
            ends = np.cumsum(sizes)
            ask = asks["ask"].to_numpy()
            queries = [list(zip(terms[start:end].tolist(), weights[start:end].tolist())) for start, end in zip(ends - sizes, ends)]
            for at in range(0, len(queries), TOGETHER):
                for scores, ids in shard.best(queries[at : at + TOGETHER], k):
                    found.append([{"score": int(s), "id": i} for s, i in zip(scores.tolist(), ids.tolist())])
        best = pa.list_(pa.struct([("score", pa.int64()), ("id", pa.int64())]))
        return pa.table({"ask": pa.array(ask, pa.int64()), "best": pa.array(found, best)})

    return search


def _terms_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each row has, and all terms and weights in a row."""
    lists = column.combine_chunks()
    flat = lists.flatten()
    return lists.value_lengths().to_numpy(), flat.field("term").to_numpy(), flat.field("weight").to_numpy()
