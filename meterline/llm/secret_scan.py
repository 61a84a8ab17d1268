"""Secrets in texts, also inside nested encodings.

Every text is a worklist of layers. A layer is scanned, then unwrapped: URL and
Unicode escapes are decoded in place, base64 runs and the compressed data in them become
layers of their own, and these are scanned and unwrapped in turn until nothing new
appears. Escapes give bytes, so compressed data is also found where it was written
with them. Each character of a layer knows its place in the original text, so a secret found
five layers down is reported where its outermost encoding stands.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from meterline.llm.batches import small_batches
from meterline.session import table_path

KINDS = ("assign", "access", "hex")
PIECE = 1 << 20
MAX_RUN = 1 << 26
MAX_DEPTH = 50

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_ESCAPES = re.compile(
    r"""(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|\\[0-3][0-7]{2}|\\[0abfnrtv\\'"/]|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});"""
)
_LETTERS = dict(zip("0abfnrtv", "\0\a\b\f\n\r\t\v"))
# How gzip, zlib, bzip2 and zstandard data start, its skippable frames included.
_PACKED = re.compile(r"\x1f\x8b|x[\x01^\x9c\xda]|BZh[1-9]|\(\xb5/\xfd|[P-_]\*M\x18")
_BREAK = re.compile(r"[ \t\r]*+(?:\n|\\r\\n|\\n)[ \t\r\n]*+")
# At least 20 characters, with or without line breaks among them.
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-](?:(?:{_BREAK.pattern})?+[A-Za-z0-9+/_-]){{19,}}+={{0,2}}")
_WIDE = re.compile(r"(?:\0[\x01-\x7f]){8,}|(?:[\x01-\x7f]\0){8,}")
# The end of a text, reversed, that may be part of an encoded run: also escaped, in UTF-16 or over line breaks.
_OPEN_END = re.compile(r"(?:\0?+[A-Za-z0-9+/_=%\\&#;-]|(?:\0?+[ \t\r])*+\0?+\n(?:\0?+[ \t\r\n])*+)*+")
_OVERLAP = 256
# Compressed bytes taken at once; they may hold a thousand times as many, and far more with zstandard.
_STEP = 256
_DAMAGED = (OSError, ValueError, EOFError, zlib.error, zstandard.ZstdError)
_WORD = re.compile(r"[A-Za-z]?[a-z]+")

_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_decoded long, n_unopened long"

Span = tuple[int, int, int]


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with the places of its secrets.

    ``n_assign, n_access, n_hex`` count the secrets written plainly and ``base_sha256`` digests their spans;
    ``spans`` lists all as ``kind:start:end`` in code points, end exclusive, by start and kind, and
    ``n_decoded`` says how many of them only decoding revealed. A null text has none.
    Compressed layers are read as a stream, whatever their size. ``n_unopened`` counts places where that leaves something
    unread: an unbroken encoded run of over 64 MB within compressed data, which is scanned in parts, or over 50 compressed layers in one another.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for text in batch.column(1):
                base, added, unopened = find_secrets(text.as_py() or "")
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                for column, value in zip(columns, [*counts, digest, written(base + added), len(added), len(unopened)]):
                    column.append(value)
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[part.split()[0] for part in _SCHEMA.split(", ")],
            )

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(scan, _SCHEMA)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text``, and every encoded run that holds one, replaced by ``mark``.

    So is an encoded run that could not be read as a whole.
    """
    at = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array([None if t.as_py() is None else redacted(t.as_py(), mark) for t in batch.column(at)], pa.string())
            columns = [texts if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the secrets in all documents."""
    return secret_spans(spark.read.parquet(table_path(data_dir, "documents")))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def redacted(text: str, mark: str) -> str:
    base, added, unopened = find_secrets(text)
    parts, at = [], 0
    for start, _, end in sorted(base + added + unopened):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def plain_secrets(text: str) -> list[Span]:
    """Secrets written plainly, as (start, kind, end).

    Most texts hold none of the names and no long word, which plain searches tell far faster than the patterns.
    """
    found, lower = [], text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if longest_word(text) >= 16:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def longest_word(text: str) -> int:
    return max(map(len, text.split()), default=0)


class Layer:
    """A decoded text with the original range of each of its characters; None where it is the original."""

    def __init__(self, text: str, starts: np.ndarray | None = None, ends: np.ndarray | None = None):
        self.text, self.starts, self.ends = text, starts, ends

    def source(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[start:end].max()))

    def ranges(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            return np.arange(start, end), np.arange(start + 1, end + 1)
        return self.starts[start:end], self.ends[start:end]


def find_secrets(text: str, depth: int = 0) -> tuple[list[Span], list[Span], list[Span]]:
    """Plain secrets, those that decoding adds, and encoded runs that could not be read as a whole.

    ``depth`` says how many compressed layers the text lies in; within them, only the kinds found count, not the places.
    """
    base = plain_secrets(text)
    known, seen, unopened = set(base), set(), set()
    whole = Layer(text)
    work = [whole]
    while work:
        layer = work.pop()
        if layer is not whole:
            state = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16)
            state.update(b"" if layer.starts is None else layer.starts.tobytes())
            state = state.digest()
            if state in seen:
                continue
            seen.add(state)
            for start, kind, end in plain_secrets(layer.text):
                lo, hi = layer.source(start, end)
                known.add((lo, kind, hi))
            for start, end in packed_ranges(layer.text):
                kinds, complete = packed_kinds(layer.text[start:end].encode("latin-1"), depth + 1)
                lo, hi = layer.source(start, end)
                known |= {(lo, kind, hi) for kind in kinds}
                unopened |= set() if complete else {(lo, 0, hi)}
        work += [inner for inner in (unescaped(layer), narrowed(layer)) if inner]
        for run, lines in base64_runs(layer.text):
            data = decoded(run)
            if _opener(data):
                kinds, complete = packed_kinds(data, depth + 1)
                lo, hi = layer.source(lines[0][0], lines[-1][1])
                known |= {(lo, kind, hi) for kind in kinds}
                unopened |= set() if complete else {(lo, 0, hi)}
            else:
                work.append(Layer(data.decode("latin-1")) if depth else decoded_layer(layer, lines, data))
    return base, sorted(known - set(base)), sorted(unopened)


def packed_kinds(data: bytes, depth: int) -> tuple[set[int], bool]:
    """The kinds of secrets in compressed data, and whether all of it could be read."""
    pieces = opened(iter([data]))
    while _opener(first := b"".join(itertools.islice(pieces, 4))):
        if depth >= MAX_DEPTH:
            return set(), False
        pieces, depth = opened(itertools.chain([first], pieces)), depth + 1
    kinds, whole = set(), True
    for text, cut in overlapping(itertools.chain([first], pieces)):
        base, added, unopened = find_secrets(text, depth)
        kinds |= {kind for _, kind, _ in base + added}
        whole = whole and not cut and not unopened
    return kinds, whole


def overlapping(pieces: Iterator[bytes]) -> Iterator[tuple[str, bool]]:
    """The stream as texts of bounded size, and whether an encoded run had to be cut at the end of one.

    A text goes on until no encoded run crosses its end, and the next one starts with its last characters.
    """
    parts, size, enough, cut = [], 0, PIECE, False
    for piece in pieces:
        parts.append(piece.decode("latin-1"))
        size += len(parts[-1])
        if size < enough:
            continue
        text = "".join(parts)
        tail = _OPEN_END.match(text[::-1]).end()
        if tail > PIECE // 2 and size < MAX_RUN:
            parts, enough = [text], 2 * size
            continue
        # What is left of a run that was cut is read at each distance modulo 4.
        again, cut = 4 if cut else 1, tail > PIECE // 2
        yield from ((text[skip:], cut) for skip in range(again))
        parts = [text[-_OVERLAP if cut else -_OVERLAP - tail :]]
        size, enough = len(parts[0]), len(parts[0]) + PIECE
    text = "".join(parts)
    yield from ((text[skip:], False) for skip in range(4 if cut else 1))


def opened(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """What compressed data holds, all its members one after another; what follows them, or is damaged, comes as it is."""
    unit, held, more = None, b"", b""
    for piece in pieces:
        for at in range(0, len(piece), _STEP):
            held += piece[at : at + _STEP]
            while held:
                if unit is None:
                    # Members may be padded with zeros.
                    held = held.lstrip(b"\0")
                    if len(held) < 4:
                        break
                    make = _opener(held)
                    if make is None:
                        yield held
                        yield piece[at + _STEP :]
                        yield from pieces
                        return
                    unit = make()
                try:
                    more = unit.decompress(held, PIECE) if isinstance(unit, bz2.BZ2Decompressor) else unit.decompress(held)
                    while more:
                        yield more
                        more = b"" if unit.eof or getattr(unit, "needs_input", True) else unit.decompress(b"", PIECE)
                except _DAMAGED:
                    yield held
                    yield piece[at + _STEP :]
                    yield from pieces
                    return
                held, unit = (unit.unused_data, None) if unit.eof else (b"", unit)
    yield held


def packed_ranges(text: str) -> Iterator[tuple[int, int]]:
    """Where a text whose characters stand for bytes holds compressed data."""
    found = _PACKED.search(text)
    while found:
        end = packed_end(text, found.start())
        if end > found.start():
            yield found.start(), end
        found = _PACKED.search(text, max(end, found.start() + 1))


def packed_end(text: str, at: int) -> int:
    """The end of the compressed members that follow one another from ``at``, or of what can be read of them."""

    def bytes_from(at: int) -> bytes:
        part = text[at : at + _STEP]
        return part.encode("latin-1") if part.isascii() or max(part) < "\u0100" else b""

    while make := _opener(bytes_from(at)):
        unit = make()
        while not unit.eof and (part := bytes_from(at)):
            try:
                more = unit.decompress(part, PIECE) if isinstance(unit, bz2.BZ2Decompressor) else unit.decompress(part)
                while more and not unit.eof and not getattr(unit, "needs_input", True):
                    more = unit.decompress(b"", PIECE)
            except _DAMAGED:
                return at
            at += len(part)
        if not unit.eof:
            break
        at -= len(unit.unused_data)
    return at


def unescaped(layer: Layer) -> Layer | None:
    """The layer with one level of URL, Unicode and character escapes decoded; None if it has none.

    URL escapes become one character for each byte, as base64 does.
    """
    text, pieces, starts, ends, at = layer.text, [], [], [], 0
    if "%" not in text and "\\" not in text and "&#" not in text:
        return None
    for m in _ESCAPES.finditer(text):
        decoded = _decode_escape(m[0])
        pieces += [text[at : m.start()], decoded]
        lo, hi = layer.ranges(at, m.start())
        starts.append(lo)
        ends.append(hi)
        # Characters of a run share it by length, so a byte run of a URL maps exactly.
        widths = np.array([_width(m[0], c) for c in decoded], np.int64)
        edge = m.start() + np.minimum(np.concatenate([[0], np.cumsum(widths)]), len(m[0]))
        edge[-1] = m.end()
        own = np.maximum(edge[:-1], m.start())
        lo, hi = layer.ranges(m.start(), m.end())
        starts.append(lo[np.minimum(own - m.start(), len(lo) - 1)])
        ends.append(hi[np.maximum(edge[1:] - m.start() - 1, 0)])
        at = m.end()
    if not pieces:
        return None
    lo, hi = layer.ranges(at, len(text))
    return Layer("".join([*pieces, text[at:]]), np.concatenate([*starts, lo]), np.concatenate([*ends, hi]))


def narrowed(layer: Layer) -> Layer | None:
    """The ASCII passages of UTF-16 in the layer, of either byte order; None if it has none."""
    found = [(m.start() + (m[0][0] == "\0"), m.end()) for m in _WIDE.finditer(layer.text)] if "\0" in layer.text else []
    if not found:
        return None
    lo, hi = layer.ranges(0, len(layer.text))
    # Each passage keeps the character after it as a blank, which holds them apart.
    places = np.concatenate([np.append(np.arange(start, end, 2), end - 1) for start, end in found])
    return Layer("".join(layer.text[start:end:2] + " " for start, end in found), lo[places], hi[places])


def _decode_escape(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("latin-1")
    if run[0] == "&":
        code = int(run[3:-1], 16) if run[2] in "xX" else int(run[2:-1])
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    if run[1] == "u":
        return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    if run[1] == "x":
        return chr(int(run[2:], 16))
    return chr(int(run[1:], 8)) if len(run) == 4 else _LETTERS.get(run[1], run[1])


def _width(run: str, char: str) -> int:
    if run[0] == "%":
        return 3
    if run[:2] == "\\u":
        return 6 if char < "\U00010000" else 12
    return len(run)


def base64_runs(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Base64 in a text, joined over line breaks, as its characters and the places of its lines.

    A word on the line before shifts the characters that are decoded together, so a run is also read from the
    first line at each other distance modulo 4, and from every line that starts like compressed data.
    """
    for m in _BASE64.finditer(text):
        edges = [m.start(), *(edge for b in _BREAK.finditer(text, m.start(), m.end()) for edge in b.span()), m.end()]
        lines = list(zip(edges[::2], edges[1::2]))
        size = sum(end - start for start, end in lines)
        # Whole base64 has a multiple of 4 characters; plain words after it are the text that follows.
        while len(lines) > 1 and size % 4 and _WORD.fullmatch(text, *lines[-1]):
            start, end = lines.pop()
            size -= end - start
        run = "".join(text[start:end] for start, end in lines)
        at, read = 0, set()
        for n, (start, end) in enumerate(lines):
            if at % 4 not in read or _opener(decoded(run[at : at + 2 * _STEP])):
                read.add(at % 4)
                yield run[at:], lines[n:]
            at += end - start


def decoded(run: str) -> bytes:
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(body[: len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))


def _opener(data: bytes):
    """What makes a decompressor for data that starts like this; None if it is not compressed."""
    if data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        make = _inflater
    elif data[:3] == b"BZh":
        make = bz2.BZ2Decompressor
    elif data[:4] == b"\x28\xb5\x2f\xfd" or data[1:4] == b"\x2a\x4d\x18" and data[0] >> 4 == 5:
        make = _zstandard
    else:
        return None
    try:
        make().decompress(data[:_STEP])  # Text can start like this too.
    except _DAMAGED:
        return None
    return make


def _inflater():
    return zlib.decompressobj(47)


def _zstandard():
    return zstandard.ZstdDecompressor().decompressobj()


def decoded_layer(layer: Layer, lines: list[tuple[int, int]], data: bytes) -> Layer:
    """A layer for what base64 in these lines holds, exact to the character.

    Its text has one character for each byte. All patterns are ASCII, so they match the same in any encoding
    that extends it, and also between bytes that are no text.
    """
    places = np.concatenate([np.arange(start, end) for start, end in lines])
    lo, hi = (places, places + 1) if layer.starts is None else (layer.starts[places], layer.ends[places])
    edges, last = np.arange(len(data) + 1) * 8, len(lo) - 1
    return Layer(data.decode("latin-1"), lo[np.minimum(edges[:-1] // 6, last)], hi[np.minimum((edges[1:] - 1) // 6, last)])
