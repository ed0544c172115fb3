from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from pagetally.llm.mixing import MARKS, STEP, mix, mixed_documents


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def check(docs, block_words=4096):
    rows = [(r["doc_id"], r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in docs.collect()]
    sizes = defaultdict(int)
    for _, source, n in rows:
        sizes[source] += n
    want = targets(sizes)
    found = mix(docs, block_words=block_words).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, n) for i, _, n in rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    source = {i: s for i, s, _ in rows}
    taken = defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix(docs.repartition(3), block_words=block_words).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_meet_their_targets(spark, data_root, folder):
    check(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"))


@pytest.mark.parametrize("block_words", [1, 7, 1000])
def test_hot_tiny_and_empty_sources(spark, block_words):
    rows = [(i, "w " * (i % 9), "hot") for i in range(200)] + [(300, "a b", "tiny"), (301, None, "none"), (302, "x " * 90, None), (303, " ", "z"), (304, "p q r", "é")]
    check(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, slots int"), block_words)


def test_documents_repeat_as_planned(spark):
    rows = [(i, "w " * 10, "a" if i < 30 else "b") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["source"] for r in mixed.collect()) == {"a": 90, "b": 110}
    assert mixed_documents(docs.limit(0)).count() == 0 and mix(docs.limit(0)).count() == 0


def test_every_stretch_is_near_the_target_mix():
    marks = [(i * STEP % MARKS) / MARKS for i in range(4000)]
    for at in range(0, 4000, 500):
        assert abs(sum(m < 0.3 for m in marks[at : at + 500]) - 150) <= 4
