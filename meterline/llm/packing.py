"""Documents packed into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
lengths, what attention within documents costs). The longest pieces are placed first, each in the
open sequence that it leaves with the smallest weighted residual while every capacity holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.batches import small_batches
from meterline.llm.tokens import ID_BYTES, encoder, tokenizer_json
from meterline.session import checkpoint_root, table_path

BATCH_PIECES = 20_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = "at long, " + _PIECE + ", sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; ``documents`` and ``attention`` bind only if given. ``weights`` rank the residuals."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.2)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: Capacity = Capacity(), with_ids: bool = False
) -> DataFrame:
    """The pieces of ``docs`` (``doc_id, text``) with their places in sequences.

    A document's ids end with ``end_id``; only documents longer than a sequence are cut. A piece has its number
    ``piece``, the ids before it in its document ``start``, its ``length`` and ``ids_crc32``, and lies in ``sequence_id``
    from ``offset`` on, without gaps. A null or empty text is the end id alone.

    Pieces are dealt at random into batches of about ``BATCH_PIECES``, and each batch is packed on its own.
    Repeated rows are packed as often as they occur. ``with_ids`` adds ``ids``, the token ids of each piece.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = docs.mapInArrow(_cutter(tokenizer, end_id, capacity.tokens, with_ids), _PIECE + (", ids array<int>" if with_ids else ""))
    pieces = pieces.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    batches = max(1, round(pieces.count() / BATCH_PIECES))
    batch = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(batches))
    placed = pieces.drop("ids").groupBy(batch.alias("batch")).applyInPandas(_packer(capacity), _PLACED)
    # Ids stay out of the packing, which needs lengths alone, so that a batch is small.
    return (placed.join(pieces.select("at", "ids"), "at") if with_ids else placed).drop("at")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids, lengths``: the training sequences that packed ``pieces`` with ``ids`` make up.

    ``lengths`` are those of the pieces in order, which tell where attention must not reach across documents.
    """
    inside = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("p")
    return pieces.groupBy("sequence_id").agg(inside).select("sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.length").alias("lengths"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_json())


def _cutter(tokenizer: str, end_id: int, most: int, with_ids: bool):
    end, step = np.array([end_id], "<u4").tobytes(), most * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in small_batches(batches):
            rows, parts = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
                    if with_ids:
                        parts.append(np.frombuffer(part, "<i4"))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(parts, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def _packer(capacity: Capacity):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        pieces = pieces[["at", "doc_id", "piece", "start", "length", "ids_crc32"]]
        bins, offsets = best_fit(pieces["length"].to_numpy(), capacity)
        return pieces.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return pack


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece; ``lengths`` descend and none exceeds the token capacity."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    room = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_open = made = 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        left = room[:n_open] - need
        norm = np.where((left >= 0).all(axis=1), (left * left) @ weights, np.inf)
        at = int(norm.argmin()) if n_open else 0
        if not n_open or norm[at] == np.inf:
            at, n_open = n_open, n_open + 1
            room[at], names[at] = limits, made
            made += 1
        bins[i], offsets[i] = names[at], capacity.tokens - room[at, 0]
        room[at] -= need
        if room[at, :2].min() < 1:  # full: the last open bin takes its place
            n_open -= 1
            room[at], names[at] = room[n_open], names[n_open]
    return bins, offsets
