"""Exact search, conversation tries and periodic runs against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from meterline.llm import periodic, prefix_trie, top_scores
from tests.llm.rows import TEXTS, documents


def test_best_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[50:150] = vectors[7]
    vectors[200] = 0
    vectors[:, 3] *= rng.random(400) < 0.1
    odd = [(1000, None), (1020, [1.0] * 11 + [float("nan")]), (1040, [1.0] * 11 + [None]), (1060, [float("inf")] * 12), (None, [9.0] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + rows[:30] + odd], "vec_id long, embedding array<float>, ask int, terms int")
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    expected = []
    for q in range(0, 400, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    got = top_scores.best_vectors(table, "vec_id % 20 = 0", k=5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == expected
    assert top_scores.best_vectors(table.where("vec_id IN (0, 1, 2)"), "vec_id = 0", k=5).count() == 2
    assert top_scores.best_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_word_search_in_many_shards_equals_brute_force(spark):
    """Sparse rows, of which some share no word with a query."""
    rng = random.Random(5)
    texts = {i: {rng.randrange(300) if rng.random() < 0.8 else rng.randrange(4): rng.randrange(-2, 9) for _ in range(rng.randrange(0, 25))} for i in range(900)}
    rows = spark.createDataFrame([(i, list(t.items())) for i, t in texts.items()], "id long, terms array<struct<term:long,weight:long>>")
    asked = rows.where("id < 40").withColumnRenamed("id", "ask")
    expected = []
    for ask in range(40):
        score = {i: sum(w * t.get(term, 0) for term, w in texts[ask].items()) for i, t in texts.items()}
        expected += [(ask, place, score[i], i) for place, i in enumerate(sorted(texts, key=lambda i: (-score[i], i))[:7], 1)]
    got = top_scores.top_scores(asked, rows, 7, shard_rows=100).orderBy("ask", "place").collect()
    assert [tuple(r) for r in got] == expected


def trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie's rows from all beginnings, by plain recursion over them."""
    members = defaultdict(list)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == node]
        leaves[node] = sum(leaves[n] for n in children) or 1
        saved[node] = sum(saved[n] for n in children) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), above, len(members[node]), len(children), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("subtree", [3, 1000])
def test_trie_equals_brute_force(spark, subtree):
    # Made-up chats: many share their first turn, a third are equal, one is long, one has empty turns, two have no turns.
    rng = random.Random(2)
    chats = {i: [("user", "hello")] + [(rng.choice(["user", "tool"]), rng.choice("aéb")) for _ in range(rng.randrange(6))] for i in range(60)}
    chats |= {i: [("user", "same"), ("assistant", "answer")] for i in range(5000, 5040)}
    chats |= {70: [("user", str(i % 3)) for i in range(200)], 71: [("", ""), ("user", "")], 72: [], 73: []}
    rows = [(c, t, r or None, x or None, 1, 2) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", 1, 2)], "conv_id long, turn long, role string, text string, depth int, a int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids, subtree).collect()), key=lambda r: r[:2])
    assert got == trie(chats)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_queue_keeps_its_order_when_it_spills():
    rng = random.Random(1)
    queue, held, taken = prefix_trie.SpillingQueue(most=10), [], []
    for _ in range(2000):
        if rng.random() < 0.6 or not held:
            item = (rng.randrange(500), rng.randrange(3))
            queue.push(item)
            held.append(item)
        else:
            held.remove(least := min(held))
            taken.append((queue.head(), queue.pop(), least))
    assert queue.runs and all(a == b == c for a, b, c in taken)
    assert [queue.pop() for _ in range(len(held))] == sorted(held) and queue.head() is None


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All runs, by trying every period at every place."""
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= max(period, periodic.LEAST_WORDS - period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def nested(rng: random.Random, depth: int) -> list[bytes]:
    """Words that repeat within words that repeat."""
    unit = nested(rng, depth - 1) if depth else [b"%d" % rng.randrange(2) for _ in range(rng.randrange(1, 8))]
    words = unit * rng.choice([1, 2, 2, 3, 5, 9])
    return words[: len(words) - rng.randrange(min(len(unit), 6))] + [b"x"] * rng.randrange(2)


def test_runs_equal_brute_force():
    rng = random.Random(4)
    texts = [sum((nested(rng, rng.randrange(4)) for _ in range(3)), [])[:1500] for _ in range(150)]
    fibonacci = [[b"a"], [b"a", b"b"]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    halves = [b"a", b"b"] * 150 + [b"a"]
    texts += [[], [b"a"], [b"a"] * 2000, fibonacci[-1], halves + halves]
    assert periodic.find_runs(texts) == [runs_of(t) for t in texts]


def test_runs_of_documents(spark):
    loop = "intro " + "one two three four five " * 4 + "one end"
    docs = documents(spark, [*TEXTS, loop])
    rows = {r["doc_id"]: r for r in periodic.periodic_runs(docs).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate([*TEXTS, loop]):
        if len(text or "") < 10_000:
            words = (text or "").encode().split()
            assert [tuple(r) for r in rows[i]["runs"]] == runs_of(words)
    looped = rows[len(TEXTS)]
    assert tuple(looped)[1:6] == (1, 1, 21, 5, 4200)
    assert looped["collapsed"] == "intro one two three four five end"
    assert tuple(rows[0])[1:] == (0, None, None, None, None, [], "")
    digests = {r["doc_id"]: r for r in periodic.run_digests(docs).collect()}
    assert digests[len(TEXTS)]["runs_sha256"] == hashlib.sha256(b"1,21,5\n").hexdigest()
    assert digests[0]["collapsed_sha256"] == digests[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic.run_digests(docs.limit(0)).count() == 0
