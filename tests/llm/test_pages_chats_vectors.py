"""Page, chat and vector operators against plain versions of the same definitions, on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from meterline.llm import chat_format, nearest, url_filter, warc


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/1#a": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(list(url_filter.RULES), "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == [v for v in urls.values() for _ in range(2)]
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_long_lists_pass_no_false_hits(spark):
    rules = spark.range(3000).selectExpr("concat('h', id, '.org') AS host", "'/' AS path", "'block' AS verdict")
    pages = spark.range(6000).selectExpr("id AS page_id", "concat('http://h', id, '.org/') AS url")
    assert url_filter.judge_urls(pages, rules).where("verdict = 'block'").count() == 3000


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Made-up chats: 1 begins 2, 3 equals 2, 4 differs in its last turn, 5 has a null text and a repeated row.
    chats = {1: ["hi", "yo"], 2: ["hi", "yo", "a"], 3: ["hi", "yo", "a"], 4: ["hi", "yo", "b"], 5: ["hi", None]}
    rows = [(c, t, ["user", "assistant"][t % 2], text, 0) for c, texts in chats.items() for t, text in enumerate(texts)]
    rows += [(5, 1, "assistant", None, 0), (6, 0, None, "<|im_end|>", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns int")
    got = {r["conv_id"]: tuple(r)[1:] for r in chat_format.render_conversations(turns).collect()}
    assert {c: v[:2] for c, v in got.items()} == {2: (3, 2), 4: (3, 1), 5: (2, 1), 6: (1, 1)}
    assert got[5][2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>"
    assert got[6][2] == "<|im_start|>user\n<im_end><|im_end|>"
    assert chat_format.render_conversations(turns.limit(0)).count() == 0


def test_nearest_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [1.0] * 7 + [float("nan")]), (1060, [1.0] * 7 + [None]), (1080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(table, "vec_id % 20 = 0", k=5).orderBy("query_id", "rank").collect()
    expected = []
    exact = vectors.astype(float)
    for q in range(0, 300, 20):
        score = (exact * exact[q]).sum(axis=1)
        near = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        expected += [(q, rank + 1, int(i)) for rank, i in enumerate(near)]
    assert [tuple(r)[:3] for r in got] == expected
    assert nearest.nearest_neighbours(table.limit(0), "true").count() == 0


@pytest.mark.parametrize("clusters", [0, 200])
def test_most_neighbours_are_found_among_many_vectors(spark, clusters):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(24_000, 24))
    if clusters:
        vectors = vectors * 0.3 + random.normal(size=(clusters, 24))[random.integers(0, clusters, len(vectors))]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})).repartition(8)
    got = nearest.nearest_neighbours(table, "vec_id % 100 = 0", k=10, sample=8000).toPandas().groupby("query_id")["vec_id"].agg(set)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 100)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([len(got[i * 100] & set(b.tolist())) / 10 for i, b in enumerate(best)]) >= 0.9

    # Vectors with clusters need a small part of the table only.
    index = nearest.MultiIndex(vectors[:8000], nearest.CENTROIDS, 1.0)
    assert index.share_needed(vectors[:8000], 10) < (0.1 if clusters else 0.6)


def test_a_repeated_page_id_keeps_its_own_payload(spark, scratch):
    rows = [(1, "u", "a" * 2000), (1, "u", "b" * 2000), (2, "u", "b" * 2000)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/pages")
    got = [(r["page_id"], r["record_type"], r["html"]) for r in warc.read_pages(spark, f"{scratch}/pages").collect()]
    assert sorted(got, key=str) == [(1, "response", "a" * 2000), (1, "revisit", None), (2, "response", "b" * 2000)]


def test_archives_of_random_pages_equal_a_plain_reading(spark, scratch, monkeypatch):
    # Made-up pages from few pieces, so that copies and false record starts abound; read in small splits.
    rng = np.random.default_rng(3)
    pieces = ["WARC/1.0\r\n", "\r\n\r\n", "Content-Length: 7\r\n", "é" * 300, "x" * 400, "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"]
    htmls = ["".join(pieces[i] for i in rng.integers(0, len(pieces), rng.integers(0, 9))) for _ in range(120)]
    htmls += htmls[:60]
    pages = spark.createDataFrame([(i, "u", h, "x", 1) for i, h in enumerate(htmls)], "page_id long, url string, html string, file string, offset int")
    last = {h: i for i, h in enumerate(htmls)}
    expected = []
    for i, html in enumerate(htmls):
        data = html.encode()
        full = last[html] if len(data) >= 1000 and last[html] != i else None
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if full is None else "revisit", full))
    assert 20 < sum(e[3] == "revisit" for e in expected) < 100
    monkeypatch.setattr(warc, "MAX_BROADCAST_ROWS", 0)
    warc.write_pages(pages.repartition(2), f"{scratch}/plain", compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    try:
        got = warc.read_pages(spark, f"{scratch}/plain").orderBy("page_id").drop("url", "html").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == expected


def test_no_pages_give_no_records(spark, scratch):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_pages(spark, f"{scratch}/none").count() == 0


def test_archives_round_trip_with_record_starts_in_payloads(spark, scratch):
    # Made-up payloads that hold whole and broken record headers.
    fake = "x" * 50 + "\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 10\r\n\r\n"
    htmls = [fake * 30, "WARC/1.0\r\n" * 200, None, "", "é" * 600, "é" * 600, "short", "short", "\r\n\r\n" * 400]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    for compression in ("gzip", "none"):
        warc.write_pages(pages.coalesce(2), f"{scratch}/{compression}", compression=compression)
        got = warc.read_pages(spark, f"{scratch}/{compression}").orderBy("page_id").collect()
        assert [r["page_id"] for r in got] == list(range(len(htmls)))
        for r, html in zip(got, htmls):
            data = (html or "").encode()
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
            assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if r["page_id"] == 4 else ("response", None))
            assert r["html"] == (None if r["page_id"] == 4 else html or "")
