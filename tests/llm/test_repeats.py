from __future__ import annotations

import random

import numpy as np
import pytest

from pagetally.llm.repeats import drop_repeats, seeds


def plain(docs, min_words):
    """Slide every window over every text."""
    words = [(i, [w for w in t.translate({c: 32 for c in range(9, 14)}).split(" ") if w] if t else []) for i, t in docs]
    first = {}
    for i, w in words:
        for at in range(len(w) - min_words + 1 if i is not None else 0):
            run = tuple(w[at : at + min_words])
            first[run] = min(first.get(run, i), i)
    for i, w in words:
        gone = set()
        for at in range(len(w) - min_words + 1 if i is not None else 0):
            if first[tuple(w[at : at + min_words])] < i:
                gone.update(range(at, at + min_words))
        yield i, len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)


def check(docs, min_words=13):
    found = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["repeats"]), r["text"]) for r in drop_repeats(docs, min_words).collect()]
    assert sorted(found, key=repr) == sorted(plain(docs.select("doc_id", "text").collect(), min_words), key=repr)


@pytest.mark.parametrize("min_words", [1, 4, 5, 13])
def test_random_passages(spark, min_words):
    rng = random.Random(min_words)
    word = lambda: rng.choice("a b c d e f g h".split()) if rng.random() < 0.1 else str(rng.randrange(500))
    passages = [[word() for _ in range(rng.randrange(1, 60))] for _ in range(12)]
    docs = []
    for i in range(120):
        text = []
        for _ in range(rng.randrange(6)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p))
            text += [word() for _ in range(rng.randrange(20))] + p[cut if rng.random() < 0.5 else 0 : None if rng.random() < 0.5 else cut + 20]
        docs.append((rng.randrange(100), " ".join(text), 1))
    check(spark.createDataFrame(docs, "doc_id long, text string, mark int").repartition(4), min_words)


def test_odd_rows(spark):
    long = " ".join(map(str, range(40)))
    docs = [
        (1, long), (2, f"so {long} it goes"), (2, long), (3, None), (4, ""), (5, " \t\n"), (None, long), (None, None), (6, "x " * 30), (7, "x " * 13), (8, "x " * 12),
        (9, long.replace(" 20 ", " 20\x0b\n21 ")), (10, long.replace(" ", " ")), (11, "é " * 20), (12, f"é é {long} {long}"), (0, "20 21 22 23 24 25 26 27 28 29 30 31 32"),
    ]
    check(spark.createDataFrame(docs, "doc_id long, text string"))
    assert drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    check(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"))


def test_every_window_has_a_seed():
    rng = np.random.default_rng(0)
    words, ends = rng.integers(0, 50, 1000, np.uint64), np.array([0, 5, 300, 300, 980, 1000])
    words[400:500] = 7
    _, _, _, first, counts, _ = seeds(words, np.diff(ends, prepend=0), 13)
    assert max(counts) <= 9
    windows = [w for s, n in zip(first, counts) for w in range(s, s + n)]
    assert windows == [w for s, e in zip([0, *ends], ends) for w in range(s, e - 12)]
