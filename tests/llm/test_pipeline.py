"""The corpus pipeline on made-up documents: each stage's decision takes effect."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    # Made-up secret in an otherwise clean text.
    texts = [prose(1, 200), prose(1, 200) + " more", "menu | home | about", None, prose(2, 200) + "\nThe token=abcdefghijklmnop was here in the middle of it."]
    docs = documents(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents(spark).columns, name
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(rows) == {0, 4}
    assert rows[0] == texts[0] and "abcdefghijklmnop" not in rows[4]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).where("length > 2048").count() == 0
