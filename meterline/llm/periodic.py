"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that lasts at least two periods
and ``LEAST_WORDS`` words and that no neighbouring word continues. All runs are found, of any period.

Periods up to ``SHORT`` are read off directly. Longer ones are found scale by scale with string synchronising sets. On
the scale of periods in ``(P / 2, P]``, a position is selected if the hash of the ``P / 4`` words from it is the least in some window
of neighbouring positions. That depends on the words alone, so a run has the same positions selected in each of its periods, and two
selected positions with equal words propose their distance as a period. Words that lie inside a run of far shorter period are left
out of the selection, as they would propose nearly every distance. The only runs lost by this are those that join two such
short-period runs, and the pairs of these runs supply their periods.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import window_hashes, word_hashes, words_of

LEAST_WORDS = 12
SHORT = 24
CHUNK_WORDS = 1_000_000

_NEVER = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs array<struct<start:long,length:long,period:long>>, "
    "collapsed string"
)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of every document, and its text with each run cut down to its first period.

    For every row of ``docs`` (``doc_id, text``; other columns are ignored): ``doc_id, n_runs``; ``start, length, period, exponent_milli`` of the longest run (of equal
    ones the first, then the shortest period), in words, the exponent being a thousand times length by period; all ``runs`` by start and
    period; and ``collapsed``, the remaining words with single spaces. Null and empty texts, and those without runs, have no runs and four
    nulls. Rows that repeat a ``doc_id`` each give a row.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_runs_of_batches, _SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` with digests in place of lists and texts: ``runs_sha256`` of a line ``start,length,period`` for each run, ``collapsed_sha256``."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).select(
        "doc_id",
        "n_runs",
        "start",
        "length",
        "period",
        "exponent_milli",
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words as ``(start, length, period)``, by start and period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(starts[-1], np.uint64)
    for number, (start, text) in enumerate(zip(starts, texts)):
        words[start : start + len(text)] = word_hashes(text)
        # A value of its own ends each text, so that no run crosses texts.
        words[start + len(text)] = int.from_bytes(hashlib.blake2b(b"end of text %d" % number, digest_size=8).digest(), "little")
    found = _short_periods(words)
    scale = 2 * SHORT
    while scale < 2 * sizes.max(initial=0):
        # A run of this scale has more words than the scale.
        long = np.flatnonzero(sizes > scale)
        found = _merged(found, _longer_periods(words, found, scale, [(starts[i], starts[i] + sizes[i] + 1) for i in long]))
        scale *= 2
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, (start, end, period) in zip(owner.tolist(), found[np.lexsort((found[:, 2], found[:, 0]))].tolist() if len(found) else []):
        runs[text].append((start - int(starts[text]), end - start, period))
    return runs


def _merged(*parts: np.ndarray) -> np.ndarray:
    """Runs ``(start, end, period)`` by start, end; each stretch once, with its smallest period."""
    runs = np.concatenate(parts)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Runs with periods up to ``SHORT``: long stretches of words that equal the word a period later."""
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        breaks = np.flatnonzero(words[:-period] != words[period:])
        breaks = np.concatenate([[-1], breaks, [len(words) - period]])
        at = np.flatnonzero(np.diff(breaks) - 1 >= max(period, LEAST_WORDS - period))
        found.append(np.column_stack([breaks[at] + 1, breaks[at + 1] + period, np.full(len(at), period)]))
    return _merged(*found)


def _longer_periods(words: np.ndarray, known: np.ndarray, scale: int, texts: list[tuple[int, int]]) -> np.ndarray:
    """Runs with periods in ``(scale / 2, scale]`` within the given ``texts``; ``known`` are all runs with shorter periods."""
    context = scale // 4
    dense = known[(known[:, 2] <= context // 3) & (known[:, 1] - known[:, 0] >= context)]
    proposals = [_joined_periods(words, dense, scale)]
    for lo, hi in texts:
        hashes = _context_hashes(words[lo:hi], context)
        inside = dense[np.searchsorted(dense[:, 0], lo) : np.searchsorted(dense[:, 0], hi)]
        for start, end, _ in inside.tolist():
            hashes[start - lo : end - lo - context + 1] = _NEVER
        chosen = _synchronising(hashes, context + 1)
        proposals.append(_equal_pairs(hashes[chosen], chosen, scale) + np.array([lo, 0]))
    pairs = np.concatenate(proposals)
    found, last, reach = [], 0, 0
    for at, period in pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))].tolist():
        if period == last and at < reach:
            continue
        start, reach = _stretch(words, at, period)
        last = period
        if reach - start >= period:
            found.append((start, reach + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def _context_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on, put together from the hashes of its halves."""
    if size <= LEAST_WORDS:
        return window_hashes(words, size)
    half = size // 2
    halves = _context_hashes(words, half)
    mixed = (halves[: len(halves) - half] ^ (halves[: len(halves) - half] >> _SHIFT)) * _MIX + halves[half:]
    return (mixed ^ (mixed >> _SHIFT)) * _MIX


def _synchronising(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the least of some ``window`` consecutive ones."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    least = _sliding(np.minimum, hashes, window)
    # A hash is never below the least of a window that holds it, so it is one of them if it equals the greatest of these.
    padded = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    return np.flatnonzero((_sliding(np.maximum, padded, window) == hashes) & (hashes != _NEVER))


def _sliding(pick: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """``pick`` over every ``window`` consecutive values."""
    width = 1
    while 2 * width <= window:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (window - width)], values[window - width :])


def _equal_pairs(hashes: np.ndarray, positions: np.ndarray, scale: int) -> np.ndarray:
    """``(position, distance)`` of all pairs with equal hashes whose distance is in ``(scale / 2, scale]``."""
    order = np.lexsort((positions, hashes))
    hashes, positions = hashes[order], positions[order]
    pairs, step = [np.empty((0, 2), np.int64)], 1
    while step < len(positions):
        distance = positions[step:] - positions[:-step]
        near = (hashes[step:] == hashes[:-step]) & (distance <= scale)
        if not near.any():
            break
        at = np.flatnonzero(near & (2 * distance > scale))
        pairs.append(np.column_stack([positions[at], distance[at]]))
        step += 1
    return np.concatenate(pairs)


def _joined_periods(words: np.ndarray, dense: np.ndarray, scale: int) -> np.ndarray:
    """``(position, period)`` of the squares that two touching runs of one short period can form across their border.

    Their halves each lie in one of the two runs, so a period must bring the short periods of both into step.
    """
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    left, right = dense[:-1], dense[1:]
    touching = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1])
    pairs = []
    for (a, b, short), (c, d, _) in zip(left[touching].tolist(), right[touching].tolist()):
        root = words[c : c + short]
        shift = next((i for i in range(short) if np.array_equal(words[b - short - i : b - i], root)), None)
        if shift is not None:
            step = c - (b - short - shift)
            low, high = scale // 2 + 1, min(scale, b - a, d - c, (d - a) // 2)
            pairs += [(max(a, c - period), period) for period in range(low + (step - low) % short, high + 1, short)]
    return np.array(pairs, np.int64).reshape(-1, 2)


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those a ``period`` later."""
    end, size = at, 64
    while end + period < len(words):
        later = words[end + period : end + period + size]
        same = words[end : end + len(later)] == later
        if not same.all():
            end += int(same.argmin())
            break
        end, size = end + len(later), 2 * size
    start, size = at, 64
    while start:
        size = min(size, start)
        same = (words[start - size : start] == words[start - size + period : start + period])[::-1]
        if not same.all():
            start -= int(same.argmin())
            break
        start, size = start - size, 2 * size
    return start, end


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = words_of(text.as_py())
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
            if size >= CHUNK_WORDS:
                yield _result(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield _result(ids, texts)


def _result(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    rows = []
    for doc_id, words, runs in zip(ids, texts, find_runs(texts)):
        kept = words
        if runs:
            edges = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                edges[start + period] += 1
                edges[start + length] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        rows.append(
            {
                "doc_id": doc_id,
                "n_runs": len(runs),
                "start": start,
                "length": length,
                "period": period,
                "exponent_milli": 1000 * length // period if runs else None,
                "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
                "collapsed": b" ".join(kept).decode("utf-8", "surrogatepass"),
            }
        )
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    numbers = [(name, pa.int64()) for name in ("doc_id", "n_runs", "start", "length", "period", "exponent_milli")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([*numbers, ("runs", pa.list_(run)), ("collapsed", pa.string())]))
