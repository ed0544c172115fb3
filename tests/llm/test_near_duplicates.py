from __future__ import annotations

import pytest
import xxhash

from pagetally.llm.components import connected_components
from pagetally.llm.simhash import _variant_links, drop_near_duplicates, fingerprint, near_duplicates
from pagetally.sources.sinks import stored

SCHEMA = "doc_id long, text string, fp string, copy int"


def plain_fingerprint(text, n=4):
    w = [x for x in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
    shingles = [" ".join(w[i : i + n]) for i in range(max(1, len(w) - n + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, most=4):
    group = {i: i for i in fps}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(fps)
    for i in ids:
        for j in ids:
            if i < j and bin(fps[i] ^ fps[j]).count("1") <= most:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in ids}


def check(rows, most=4):
    fps = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(fps, most)


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two three", "A b c d", "é É a b\tc\nd e e e e e e e", "x " * 70_000])
def test_fingerprint_matches_plain_version(text):
    assert fingerprint(text, 4) == plain_fingerprint(text)


def test_groups_match_all_pairs_on_odd_rows(spark):
    base = [f"w{i} x{i * 7 % 13} y{i % 5}" for i in range(40)]
    texts = [None, "", "one", "ONE", *[" ".join(base[: 40 - k]) + (" end" * (k % 3)) for k in range(25)], *["copy of it all here"] * 5]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)] + [(4, texts[4], "clash", 0)], SCHEMA)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    check(rows)


@pytest.mark.parametrize("most", [0, 1, 3, 4, 6])
def test_links_up_to_any_distance(spark, most):
    docs = spark.createDataFrame([(i, " ".join(f"t{j}" for j in range(60 + i)), "", 0) for i in range(60)], SCHEMA)
    check(near_duplicates(docs, max_distance=most).collect(), most)


def test_groups_over_tables(spark, sf001):
    check(near_duplicates(spark.read.parquet(f"{sf001}/documents.parquet")).collect())


def test_index_keys_are_never_broadcast(spark):
    classes = stored(spark.range(100).selectExpr("id as fp", "id as class"), "classes")  # a small file, but 64 rows for each of its own
    plan = _variant_links(classes, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_that_grow_with_the_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a b c d {i % 7}", "u", 1) for i in range(40)], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.count() > 0
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e", "u", 1), (1, "a b c d e", "v", 2), (1, "a b c d e", "v", 2), (7, "quite another text this is", "w", 3), (None, "a b c d e", "z", 4)], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "copy").collect())) == sorted(["Row(doc_id=1, copy=2)", "Row(doc_id=7, copy=3)", "Row(doc_id=None, copy=4)"])


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0 and drop_near_duplicates(none).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(5, 5), (None, 3), (7, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 40)}
