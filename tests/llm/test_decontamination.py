from __future__ import annotations

import hashlib
import random
import re

import pytest

from pagetally.llm import decontamination
from pagetally.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, length=10):
    """Slide every phrase over every text."""
    phrases = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            phrases.setdefault(tuple(w[i : i + length]), set()).add(item)
    by_length = {}
    for p in phrases:
        by_length.setdefault(len(p), set()).add(p)
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for n, some in by_length.items():
            for i in range(len(w) - n + 1):
                if (p := tuple(w[i : i + n])) in some:
                    hit.update(range(i, i + n))
                    found |= phrases[p]
        ids = ",".join(sorted(map(str, found)))
        yield doc_id, len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def check(spark, docs, items):
    found = contamination(docs, items).collect()
    want = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(map(tuple, found)) == sorted(want)


def test_odd_texts(spark):
    ten = "the quick brown fox jumps over the lazy dog again"
    docs = [
        (1, f"So THE-quick brown\nfox jumps over the lazy dog again, {ten} today"), (2, ten.replace("dog", "cat")), (3, None), (4, ""), (5, "hi the the hi"),
        (6, "the the the the the the the the the the the the"), (7, ten + " and so on"), (8, "É É é"), (9, f"{ten} " * 40),
    ]
    items = [(10, ten + " and so on it goes"), (9, "É É"), (2, None), (3, ""), (4, "hi"), (5, "the " * 11), (6, "never seen words here"), (7, ten), (7, ten)]
    check(spark, spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, term int, word string"), spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    read = lambda t: spark.read.parquet(f"{data_root}/{folder}/{t}.parquet")
    check(spark, read("documents"), read("benchmark"))


def test_words_near_their_place(spark):
    docs = spark.createDataFrame([(1, "alpha then beta gamma delta"), (2, "alpha x x x x x beta gamma delta")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    near = {r["doc_id"]: r["contaminated"] for r in contamination(docs, items, slop=1).collect()}
    assert near == {1: True, 2: False}


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_displaced_words_match_plain_version(spark, slop):
    draw = random.Random(slop)
    docs = [(0, "a x b c d y r"), (1, "b c d r"), (2, "r"), (3, None)] + [(i, " ".join(draw.choices("abcdrxyz", k=draw.randrange(1, 14)))) for i in range(4, 150)]
    items = [(1, "a b c d r"), (2, "r a r"), (3, "z"), (4, "x y")]
    want = set()
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for item, phrase in items:
            terms = split(phrase)
            for start in range(-slop - len(terms), len(w) + slop + 1):
                if all(term in w[max(0, start + i - slop) : max(0, start + i + slop + 1)] for i, term in enumerate(terms)):
                    found.add(item)
                    hit |= set(range(start, start + len(terms))) & set(range(len(w)))
        want.add((doc_id, len(w), len(hit), len(found)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = contamination(table, spark.createDataFrame(items, "item_id long, text string"), slop=slop)
    assert {tuple(r)[:4] for r in rows.collect()} == want


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, "x y z", 6), (None, "a b c", 7)], "doc_id long, text string, leaked int")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert {r["leaked"] for r in drop_contaminated(docs, items).collect()} == {6, 7}
    none = docs.limit(0)
    assert contamination(none, items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 3


def test_candidate_documents_stay_spread_over_tasks(spark, monkeypatch):
    tasks, stored = {}, decontamination.stored

    def counted(df, name):
        tasks[name] = df.rdd.getNumPartitions()
        return stored(df, name)

    monkeypatch.setattr(decontamination, "stored", counted)
    docs = spark.createDataFrame([(i, "a b c") for i in range(50)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert contamination(docs, spark.createDataFrame([(1, "b")], "item_id long, text string")).where("contaminated").count() == 50
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks["candidate-documents"] > 1
