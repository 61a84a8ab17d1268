"""Judging URLs by allow and block lists: a blocked Bloom filter first, then an exact join.

A list may hold many millions of entries, and most URLs match none. An entry sets a few bits of one
64-bit block, so a look-up reads a single number. Only URLs that may match reach the hash join, which
removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import table_path

BITS_PER_ENTRY = 16
MAX_BLOCKS = 1 << 20
BITS_SET = 4

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (with ``url``) plus ``host, path, rule, verdict``, which replace columns of these names.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains if the URL's path starts
    with the rule's. Of the rules that fit, the longest wins, then the longer host, then ``block``; ``rule`` is host and path. A
    URL that no rule fits, a null one included, has a null ``rule`` and the ``default`` verdict.
    """
    own = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*own, url_host("url").alias("host"), url_path("url").alias("path"))
    rules = rules.select(F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"))
    keys = judged.select("host", "path").distinct().select("host", "path", F.inline(_keys(rules)))
    hits = keys.where(_may_be_listed(rules))
    size = F.length("r_host") + F.length("r_path")
    best = F.max(F.struct(size, F.length("r_host"), "r_verdict", F.concat("r_host", "r_path").alias("rule"))).alias("best")
    matched = hits.join(rules, ["r_host", "r_path"]).groupBy("host", "path").agg(best)
    return judged.join(matched, ["host", "path"], "left").select(
        *own, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.r_verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of all page URLs under ``RULES``."""
    listed = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)]) for rule in RULES])
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url"), rules)


def _keys(rules: DataFrame) -> Column:
    """The entries that could fit a URL. A list has few shapes, so many labels in the host and characters in the path, and one key each."""
    shapes = rules.select(F.size(F.split("r_host", r"\.")).alias("labels"), F.length("r_path").alias("chars")).distinct().collect()
    key = "named_struct('r_host', substring_index(host, '.', -{}), 'r_path', left(path, {}))"
    listed = ", ".join(key.format(s["labels"], s["chars"]) for s in shapes if None not in s)
    return F.expr(f"CAST(array({listed}) AS array<struct<r_host: string, r_path: string>>)")


def _may_be_listed(rules: DataFrame) -> Column:
    """Whether the Bloom filter of ``rules`` holds the key ``r_host, r_path``. The filter has ``MAX_BLOCKS`` numbers (8 MB) at most; a longer list passes more false hits."""
    blocks = min(MAX_BLOCKS, 1 << max(0, (rules.count() * BITS_PER_ENTRY // 64).bit_length()))

    first, second = F.xxhash64("r_host", "r_path"), F.xxhash64("r_path", "r_host")
    block, bits = F.pmod(first, F.lit(blocks)).cast("int"), F.lit(0).cast("long")
    for i in range(BITS_SET):
        position = F.pmod(F.shiftrightunsigned(second, 6 * i), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    filled = rules.select(block.alias("id"), bits.alias("bits")).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    every = rules.sparkSession.range(blocks).join(filled, "id", "left")
    number = F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    numbers = every.agg(F.sort_array(F.collect_list(number)).alias("all")).select("all.bits").scalar()
    return F.get(numbers, block).bitwiseAND(bits) == bits
