"""Token files: documents compressed one by one with a shared dictionary, found through an index.

A store is a folder with ``dictionary/`` (one file) and ``shards/`` (files in ascending ``doc_id``
order). A shard is

* one zstandard frame per document, holding its ids as little-endian unsigned 32-bit integers,
  made with the shared dictionary so that short documents compress well too;
* an index, a zstandard frame of one ``INDEX`` record per document;
* a ``FOOTER`` record with the shard's number, the index's place and the dictionary's SHA-256.

A newline follows each of these parts and belongs to none. A document is read by decoding the
index and its own frame, nothing else.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.shards import SEPARATOR, write_bytes
from meterline.llm.tokens import ID_BYTES, encoder, tokenizer_json
from meterline.session import run_folder, table_path

SAMPLE_DOCS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
SHARD_TEXT_BYTES = 256 << 20

INDEX = np.dtype([("doc_id", "<i8"), ("null", "u1"), ("offset", "<u8"), ("length", "<u4"), ("n_tokens", "<u4")])
FOOTER = np.dtype(
    [("magic", "S8"), ("shard", "<u8"), ("index_offset", "<u8"), ("index_length", "<u8"), ("docs", "<u8"), ("dictionary", "V32")]
)
MAGIC = b"TOKSHRD1"

_BATCH_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 1,
    shards: int | None = None,
    sample_docs: int = SAMPLE_DOCS,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Encode ``docs`` (``doc_id, text``), end each document with ``end_id``, and write a store at ``path``.

    The dictionary is trained on at most ``sample_docs`` documents, chosen by a hash of their ids,
    and at most ``SAMPLE_CHARS`` characters of each; the files hold whole texts.
    A shard is read whole, so ``shards`` defaults to as many as hold about ``shard_text_bytes`` bytes of text each, which
    makes files of about 100 MB, and to the session's shuffle partitions at least. A null text has no ids but the end.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary, size = _train(docs, tokenizer, end_id, sample_docs)
    write_bytes(spark.createDataFrame([(bytearray(dictionary),)], "value binary").coalesce(1), f"{path}/dictionary")
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // shard_text_bytes))
    parts = (
        docs.repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shard_writer(tokenizer, end_id, dictionary), "value binary")
    )
    write_bytes(parts, f"{path}/shards")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of a store's documents, with ``ids`` (binary) if asked.

    ``start`` counts the ids of all documents before, across shards; ``ids_crc32`` is taken over the decoded ids.
    """
    dictionary = bytes(spark.read.format("binaryFile").load(f"{path}/dictionary/part-*").first()["content"])[: -len(SEPARATOR)]
    schema = "shard long, doc_id long, at long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")
    files = spark.read.format("binaryFile").load(f"{path}/shards").select("content")
    rows = files.mapInArrow(_shard_reader(dictionary, with_ids), schema)
    # One row per shard: what lies before it.
    sizes = files.mapInArrow(_shard_sizes, "shard long, ids long")
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    starts = sizes.select("shard", before.alias("before"))
    return rows.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back: where each lies in the id stream, its length and checksum."""
    path = run_folder(spark, "tokens")
    write_tokens(spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_json())
    return read_tokens(spark, path)


class Shard:
    """A shard's bytes with random access to its documents."""

    def __init__(self, content: bytes, dictionary: bytes):
        self.content = memoryview(content)
        self.footer = shard_footer(content)
        if self.footer["dictionary"].tobytes() != hashlib.sha256(dictionary).digest():
            raise ValueError("the shard was written with another dictionary")
        at = int(self.footer["index_offset"])
        packed = self.content[at : at + int(self.footer["index_length"])]
        self.index = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), INDEX)
        self.opener = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, row: int) -> bytes:
        """The ids of the document at an index row."""
        entry = self.index[row]
        return self.opener.decompress(self.content[int(entry["offset"]) : int(entry["offset"]) + int(entry["length"])])

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, or None if the shard lacks it."""
        rows = np.flatnonzero((self.index["doc_id"] == doc_id) & (self.index["null"] == 0))
        return np.frombuffer(self.ids(rows[0]), "<u4") if len(rows) else None


def shard_footer(content: bytes) -> np.void:
    footer = np.frombuffer(content, FOOTER, 1, len(content) - FOOTER.itemsize - len(SEPARATOR))[0]
    if footer["magic"] != MAGIC:
        raise ValueError("not a token shard")
    return footer


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def _train(docs: DataFrame, tokenizer: str, end_id: int, sample_docs: int) -> tuple[bytes, int]:
    """A dictionary from a bounded sample's id arrays, empty if these are too few or too short for one; and the bytes of all texts."""
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(sample_docs).collect()
    if not chosen:
        return b"", 0
    # The pass that fetches the sample reads every text, so it also adds up their sizes.
    total = Observation()
    seen = docs.observe(total, F.sum(F.octet_length("text")).alias("bytes"))
    sample = seen.where(F.col("doc_id").isin([r["doc_id"] for r in chosen])).select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts = sample.orderBy("doc_id", "text").limit(sample_docs).select("text").collect()
    end = np.array([end_id], "<u4").tobytes()
    samples = [encoder(tokenizer).encode(r[0]) + end for r in texts]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        dictionary = b""
    return dictionary, total.get["bytes"] or 0


def _shard_writer(tokenizer: str, end_id: int, dictionary: bytes):
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        words, index, offset, parts, held = encoder(tokenizer), [], 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                parts.append(packer.compress(ids))
                index.append((doc_id or 0, doc_id is None, offset, len(parts[-1]), len(ids) // ID_BYTES))
                offset += len(parts[-1]) + len(SEPARATOR)
                held += len(parts[-1])
                if held > _BATCH_BYTES:
                    yield _binary(parts)
                    parts, held = [], 0
        if index:
            packed = zstandard.ZstdCompressor(level=LEVEL).compress(np.array(index, INDEX).tobytes())
            footer = np.array(
                [(MAGIC, TaskContext.get().partitionId(), offset, len(packed), len(index), hashlib.sha256(dictionary).digest())], FOOTER
            )
            yield _binary([*parts, packed, footer.tobytes()])

    return write


def _binary(parts: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["value"])


def _shard_reader(dictionary: bytes, with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_py(), dictionary)
                index, number = shard.index, int(shard.footer["shard"])
                ends = np.cumsum(index["n_tokens"], dtype=np.int64)
                step = 1000
                for at in range(0, len(index), step):
                    part = index[at : at + step]
                    ids = [shard.ids(at + i) for i in range(len(part))]
                    columns = [
                        pa.array(np.full(len(part), number)),
                        pa.array(part["doc_id"], mask=part["null"].astype(bool)),
                        pa.array(ends[at : at + step] - part["n_tokens"]),
                        pa.array([len(i) // ID_BYTES for i in ids], pa.int64()),
                        pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                    ]
                    names = ["shard", "doc_id", "at", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return read


def _shard_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, sizes = [], []
        for content in batch.column(0):
            data = content.as_py()
            footer = shard_footer(data)
            at = int(footer["index_offset"])
            index = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[at : at + int(footer["index_length"])]), INDEX)
            shards.append(int(footer["shard"]))
            sizes.append(int(index["n_tokens"].sum(dtype=np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(sizes, pa.int64())], names=["shard", "ids"])
