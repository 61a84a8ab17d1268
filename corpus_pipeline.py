"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before it kept and is written as Parquet before the next
one starts, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.mixing import mixed_documents
from meterline.llm.near_dedup import without_near_duplicates
from meterline.llm.packing import pack_documents
from meterline.llm.quality import clean_documents
from meterline.llm.secret_scan import redact_secrets
from meterline.llm.tokens import tokenizer_json
from meterline.session import run_folder, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are not prose, and failing lines from the others."""
    return _measured(clean_documents(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: 5-word shingles, 80 % in common."""
    return without_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, encoded ones too."""
    return _measured(redact_secrets(docs))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; a document may come up to three times."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens, with the token ids of each piece."""
    return pack_documents(docs, tokenizer_json(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; returns the token ids of each piece of text and where it lies in the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, if it is there."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
