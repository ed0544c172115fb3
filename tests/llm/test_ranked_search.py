from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from pagetally.llm import ranked_search as search
from pagetally.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, k):
    """Score every document for every item."""
    counts = [(i, Counter(split(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(split(text))
    for item, own in terms.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item, rank, None if doc_id == math.inf else doc_id, -score


def check(docs, items, k):
    found = ranked_search(docs, items, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), k)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("k", [1, 3, 100])
def test_odd_rows_and_ties(spark, monkeypatch, k):
    monkeypatch.setattr(search, "FIRST_READ", 1)
    monkeypatch.setattr(search, "BLOCK", 7)
    docs = [
        (1, "The quick brown-fox"), (2, None), (3, ""), (4, "fox fox fox"), (5, "... --"), (None, "quick fox"), (6, "É é été fox"), (7, "word " * 3000 + "fox"),
        *[(i, "brown bread and a quick bite") for i in range(40, 10, -1)], (8, "the THE the"), (8, "the THE the"),
    ]
    items = [(1, "QUICK fox!"), (2, "brown bread"), (3, None), (4, ""), (5, "nowhere"), (None, "É the"), (6, "quick"), (6, "bite"), (6, "bite"), (7, "a the fox word")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, score int, item string").repartition(3)
    check(docs, spark.createDataFrame(items, "item_id long, text string"), k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "fox")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox")], "item_id string, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ranked_search(docs, items).collect()] == [("a", 1, 1)]


def test_queries_in_several_passes(spark, monkeypatch, data_root):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 25)
    read = lambda t: spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet")
    check(read("documents"), read("benchmark"), 50)


def test_tables_with_odd_rows(spark, data_root):
    read = lambda t: spark.read.parquet(f"{data_root}/odd/{t}.parquet")
    check(read("documents"), read("benchmark"), 50)


def test_reading_ends_early(spark):
    """With one outstanding document, only the tops of the lists are read."""
    import numpy as np
    import pyarrow as pa

    n = 5000
    terms = pa.array([[0, 1]] * n, pa.list_(pa.int32()))
    times = pa.array([[50, 50]] + [[1, 1]] * (n - 1), pa.list_(pa.int32()))
    batch = pa.record_batch([pa.array(range(n), pa.int64()), pa.array([100] * n, pa.int64()), terms, times], ["doc_id", "n", "terms", "times"])
    block = search.ImpactBlock(batch, np.array([500, 700]), n, 100 * n)

    class Counting(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Counting.read += len(range(*at.indices(len(self))))
            return super().__getitem__(at)

    block.order = block.order.view(Counting)
    scores, ids = block.search(np.array([0, 1]), 1, np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert ids.tolist() == [0] and Counting.read < 100
