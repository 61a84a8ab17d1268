"""Web archives (WARC 1.0): pages written as records, and archives read by verified record boundaries.

Archives are read in splits at every ``WARC/1.0`` line, though a page may hold such a line too. So each
candidate says where its record ends, which is where the next one starts, and only what this
chain reaches from the start of the file is a record. Most candidates follow one another directly; such
runs are links of one piece, and pointer jumping doubles the reach of the few that are left
until the chains are followed to their ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.shards import write_bytes
from meterline.session import checkpoint_root, run_folder, table_path

MIN_REVISIT_BYTES = 1000
MAX_BROADCAST_ROWS = 500_000

_START = "WARC/1.0\r\n"
_END = b"\r\n\r\n"
_BLANK = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_pages(
    pages: DataFrame,
    path: str,
    captured: str = "2025-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression: str = "gzip",
) -> None:
    """Write ``pages`` (``page_id, url, html``) as archives at ``path``, one record per row.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the largest ``page_id`` is written in full
    and the others as revisits of it, without payload. A null ``html`` is an empty payload; a null or blank ``url`` is written as ``urn:page``
    and the id. Rows that repeat a ``page_id`` are judged each by its own payload. Rows without a ``page_id`` are written in full. ``compression="none"`` gives larger files that can be read in splits.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size")
    )
    large = rows.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest", "size")
    copies = large.groupBy("digest", "size").agg(F.max("page_id").alias("full"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(copies, ["digest", "size"]).where("page_id <> full").select("page_id", "digest", "full").distinct().checkpoint()
    # Few revisits go to the pages; beyond that, the pages are shuffled to them.
    rows = rows.join(_sent(revisits), ["page_id", "digest"], "left")
    revisit = F.col("full").isNotNull()
    urn = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    # A line break or blank in a URL would break the header.
    url = F.regexp_replace(F.trim(F.coalesce("url", F.lit(""))), r"[\x00-\x20]+", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_BLANK))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    headers = F.concat(
        F.lit(_START + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), urn, F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), F.when(url == "", urn).otherwise(url),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: <urn:page:"), "full", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(http) + F.octet_length(body), F.lit(_BLANK),
    )
    write_bytes(rows.select(F.concat(headers, http, body).cast("binary").alias("record")), path, _END, compression)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives at ``path``: ``file, offset, header, content`` (all bytes after the header).

    What lies between two ``WARC/1.0`` lines is a part. Offsets and lengths alone tell which parts are records, so
    contents are neither sorted nor shuffled, but for records that hold such a line themselves.
    """
    lines = spark.read.option("lineSep", _START).text(path).select(
        F.col("value").cast("binary").alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")
    )
    header = F.substring_index(F.col("part").cast("string"), _BLANK, 1)
    record_length = len(_START) + F.octet_length(header) + len(_BLANK) + _field("Content-Length", header).try_cast("long") + len(_END)
    # Written once, because a second scan may split the files at other places.
    table = run_folder(spark, "warc-parts")
    placed = lines.mapInArrow(_within_splits, "part binary, file string, split long, at long, length long")
    placed.withColumn("record_length", record_length).write.parquet(table)
    parts = spark.read.parquet(table)

    before = F.sum("size").over(Window.partitionBy("file").orderBy("split")) - F.col("size")
    splits = parts.groupBy("file", "split").agg(F.sum("length").alias("size")).select("file", "split", before.alias("before")).checkpoint()
    offset = F.col("before") + F.col("at") - len(_START)
    parts = parts.join(_sent(splits), ["file", "split"]).withColumn("offset", offset).where("offset >= 0")

    places = parts.select("file", "offset", (F.col("offset") + F.col("record_length")).alias("next")).checkpoint()
    true = reachable(places).withColumn("true", F.col("offset"))
    # A false start belongs to the record before it.
    start = F.max("true").over(Window.partitionBy("file").orderBy("offset"))
    owned = places.select("file", "offset").join(true, ["file", "offset"], "left").select("file", "offset", start.alias("start"))
    shared = F.count("*").over(Window.partitionBy("file", "start"))
    broken = owned.withColumn("n", shared).where("n > 1").select("file", "offset", "start").checkpoint()
    records = parts.select("file", "offset", F.col("part").alias("record"))
    if not broken.isEmpty():
        first = F.col("offset") == F.col("start")
        piece = F.struct("offset", F.when(first, F.col("part")).otherwise(F.concat(F.lit(_START).cast("binary"), "part")).alias("bytes"))
        pieces = parts.join(_sent(broken), ["file", "offset"]).groupBy("file", "start").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        mended = pieces.select("file", "start", F.aggregate("pieces", F.lit("").cast("binary"), lambda s, p: F.concat(s, p["bytes"])))
        records = records.join(_sent(broken.select("file", "offset")), ["file", "offset"], "left_anti").union(mended)
    size = _field("Content-Length", F.col("header")).cast("int")
    return records.withColumn("header", F.substring_index(F.col("record").cast("string"), _BLANK, 1)).select(
        "file", "offset", "header", F.substring("record", F.octet_length("header") + len(_BLANK) + 1, size).alias("content")
    )


def _sent(rows: DataFrame) -> DataFrame:
    """``rows`` to be joined: sent to the other side if they are few, else left to a shuffle."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def _within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the length of each part, its ``WARC/1.0`` line included, and the length of all before it in its split."""
    last, at = None, 0
    for batch in batches:
        lengths = [n + len(_START) for n in pc.binary_length(batch["part"]).to_pylist()]
        before = []
        for split, length in zip(zip(batch["file"].to_pylist(), batch["split"].to_pylist()), lengths):
            last, at = split, at if split == last else 0
            before.append(at)
            at += length
        columns = [*batch.columns, pa.array(before, pa.int64()), pa.array(lengths, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "file", "split", "at", "length"])


def reachable(places: DataFrame) -> DataFrame:
    """Of the candidates ``file, offset, next``, those that the chain from each file's first one reaches."""
    by_offset = Window.partitionBy("file").orderBy("offset")
    follows = F.coalesce(F.lag("next").over(by_offset) == F.col("offset"), F.lit(False))
    runs = places.withColumn("breaks", (~follows).cast("int")).withColumn("run", F.sum("breaks").over(by_offset)).select("file", "offset", "next", "run")
    runs = runs.checkpoint()
    exits = runs.groupBy("file", "run").agg(F.max_by("next", "offset").alias("next"))
    entry = runs.select("file", F.col("offset").alias("next"), F.col("run").alias("to"))
    # From each run to the place where its last record ends, if a candidate stands there.
    jumps = exits.join(entry, ["file", "next"]).select("file", F.col("run").alias("at"), "to", F.col("next").alias("enters")).checkpoint()
    reached = runs.groupBy("file").agg(F.min("offset").alias("enters")).select("file", F.lit(1).cast("long").alias("run"), "enters")
    links = jumps
    while not links.isEmpty():
        step = reached.select("file", F.col("run").alias("at")).join(links, ["file", "at"]).select("file", F.col("to").alias("run"), "enters")
        reached = reached.union(step).distinct().checkpoint()
        onward = links.select("file", F.col("at").alias("from"), F.col("to").alias("at"))
        links = onward.join(links, ["file", "at"]).select("file", F.col("from").alias("at"), "to", "enters").checkpoint()
    return runs.join(reached, ["file", "run"]).where("offset >= enters").select("file", "offset").distinct()


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page captures of archives: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, html``.

    A revisit has no ``html``; its size and digest are those of the full payload, from its headers.
    """
    records = read_records(spark, path)
    http = F.substring_index(F.col("content").cast("string"), _BLANK, 1)
    payload = F.expr(f"substring(content, octet_length(http) + {len(_BLANK)} + 1)")
    kind = _field("WARC-Type", F.col("header"))
    named = records.select("header", "content", http.alias("http"), kind.alias("record_type")).withColumn("payload", payload)
    full = F.col("record_type") == "response"
    return named.select(
        _page_of("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI", F.col("header")).alias("url"),
        F.when(full, F.octet_length("payload")).otherwise(_field("Content-Length", F.col("http")).try_cast("long")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.regexp_replace(_field("WARC-Payload-Digest", F.col("header")), "^sha1:", "")).alias("payload_digest"),
        "record_type",
        _page_of("WARC-Refers-To").alias("refers_to"),
        F.when(full, F.col("payload").cast("string")).alias("html"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back: size, digest and kind of every record."""
    path = run_folder(spark, "warc")
    write_pages(spark.read.parquet(table_path(data_dir, "pages")), path)
    return read_pages(spark, path).drop("url", "html")


def _field(name: str, header: Column) -> Column:
    """A header field's value; null if the header lacks it."""
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _page_of(field: str) -> Column:
    return F.regexp_extract(F.coalesce(_field(field, F.col("header")), F.lit("")), r"urn:page:(-?\d+)", 1).try_cast("long")
