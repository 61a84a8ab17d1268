"""Line-first cleaning: rules judge each line, then the document by how much text it lost."""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterline.llm.batches import small_batches
from meterline.llm.words import window_hashes, word_hashes, words_of
from meterline.session import table_path

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LOST_PERCENT = 40
MAX_PHRASE_PERCENT = 20
WINDOW = 8

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = re.compile(r"[.!?…。！？:;][\"'”’»)\]]*$")
_SEPARATORS = re.compile(r"[|»›•·→]")
_SYMBOL_WORD = re.compile(r"[#*$%&|<>{}~^\\]|!!|\?\?")
_NOISE = re.compile(r"[|»›•·→#*$%&<>{}~^\\!?]")
_BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "accept all cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ", ".join(["doc_id long", *(f"{c} long" for c in _COUNTS), "base_failed boolean", "kept boolean", "clean_words long"])


def quality_rules(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id, text``); ``with_text`` adds ``clean_text``, the lines that passed.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` describe the whole text. ``base_failed``:
    fewer than 20 words, or over 30 % of the words in 8-word windows that occur twice or more.
    ``kept`` is false if ``base_failed``, or if the failing lines hold over 40 % of the
    words. A null or empty text has no words and is not kept.
    """
    schema = _SCHEMA + (", clean_text string" if with_text else "")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [judge_text(text.as_py() or "") for text in batch.column(1)]
            columns = [batch.column(0)]
            columns += [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
            columns += [pa.array([r[i] for r in rows], pa.bool_()) for i in (5, 6)]
            columns += [pa.array([r[7] for r in rows], pa.int64())]
            if with_text:
                columns.append(pa.array([r[8] for r in rows], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in schema.split(", ")])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(judge, schema)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with the lines that passed as their text."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            verdicts = [judge_text(text.as_py() or "") for text in batch.column(at)]
            texts = pa.array([v[8] for v in verdicts], pa.string())
            columns = [texts if i == at else column for i, column in enumerate(batch.columns)]
            kept = pa.array([v[6] for v in verdicts], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(kept)

    return docs.mapInArrow(clean, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of all documents."""
    return quality_rules(spark.read.parquet(table_path(data_dir, "documents")))


def judge_text(text: str) -> tuple:
    """The counts, the two verdicts, the words in lines that passed, and these lines."""
    words = words_of(text)
    repeated = repeated_words(words)
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(_SPACES)]
    passed = [line for line in lines if not line.strip(_SPACES) or line_passes(line)]
    clean = "\n".join(passed)
    clean_words = len(words_of(clean))
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    kept = not failed and 100 * (len(words) - clean_words) <= MAX_LOST_PERCENT * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated,
        failed,
        kept,
        clean_words,
        clean,
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in ``WINDOW``-word windows that occur twice or more, first ones included."""
    windows = window_hashes(word_hashes(words), WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def line_passes(line: str) -> bool:
    """Whether a line with words reads as prose, not as navigation, boilerplate, shouting or noise."""
    words = line.split()
    if len(words) <= 8 and not _SENTENCE_END.search(line.rstrip()):
        return False  # a menu entry, a label or a heading
    if len(words) > 3 and (line.isupper() or sum(map(eq, words, words[1:])) * 3 > len(words)):
        return False
    if _NOISE.search(line):
        if len(_SEPARATORS.findall(line)) * 4 > len(words):
            return False
        if sum(bool(_SYMBOL_WORD.search(w)) for w in words) * 4 > len(words):
            return False
    lower = line.lower()
    phrases = sum(lower.count(phrase) * len(phrase.split()) for phrase in _BOILERPLATE if phrase in lower)
    # A paragraph may mention such a phrase; a line too short to be a text of its own, or full of them, is a notice.
    return not phrases or len(words) >= MIN_WORDS and 100 * phrases <= MAX_PHRASE_PERCENT * len(words)
