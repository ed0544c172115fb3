from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagetally.llm.importance import importance_sample, keep_quality, nth_largest
from pagetally.llm.quality_rules import RULES, apply_rules, binomial_tail, cutoffs, measures


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    again = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


TEXTS = [None, "", " \n", "a", "a b c", "a b c a b c", "a a a a", "x a b c y a b c\nx a b c", "l\nl\n l\nl\r\n\n", "# é 漢 | b\tc\x0bd\x0ce", "p q r s " * 3000]


def test_counts_match_plain_version(spark, data_root):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, h int")
    tables = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for some in (docs, tables):
        texts = {r["doc_id"]: r["text"] for r in some.collect()}
        for r in measures(some).collect():
            assert tuple(r[2:7]) == plain(texts[r["doc_id"]]), r["doc_id"]


def test_binomial_tail_is_exact(spark):
    rows = [(k, n) for n in (1, 10, 400, 5000) for k in (0, 1, 5, 60) if k <= n]
    found = spark.createDataFrame(rows, "k long, n long").withColumn("p", binomial_tail("k", "n", 0.01)).collect()
    for k, n, p in found:
        assert p == pytest.approx(sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01) + (n - i) * math.log(0.99)) for i in range(k + 1)), abs=1e-9)


def plain_cutoffs(rows, strata, limit, error):
    """Try every cutoff of every rule, then prove growing sets of rules, one stratum at a time."""
    found = set()
    fails = lambda values, rules: any(values[rule] >= cutoff for rule, cutoff in rules)
    for stratum in strata:
        own = [(good, proposes, values) for lang, good, proposes, values in rows if lang == stratum]
        part = {good: [values for g, proposes, values in own if proposes and g == good] for good in (0, 1)}
        share = lambda good, test: sum(map(test, part[good])) / max(1, len(part[good]))
        balance = lambda test: share(0, test) - 10 * share(1, test)
        best = []
        for rule in RULES:
            gain, cutoff = max((balance(lambda v: v[rule] >= c), c) for c in {v[rule] for v in part[0] + part[1]})
            if gain > 0:
                best.append((-gain, rule, cutoff))
        best = [(rule, cutoff) for _, rule, cutoff in sorted(best)]
        rules = [r for i, r in enumerate(best) if balance(lambda v: fails(v, [r]) and not fails(v, best[:i])) > 0]
        proof = [values for good, proposes, values in own if good and not proposes]
        for i in range(len(rules)):
            k = sum(fails(v, rules[: i + 1]) for v in proof)
            if sum(math.comb(len(proof), j) * limit**j * (1 - limit) ** (len(proof) - j) for j in range(k + 1)) > error / len(strata):
                break
            found.add((stratum, *rules[i]))
    return found


def test_cutoffs_match_plain_version(spark):
    draw, rows = random.Random(3), []
    strata = {"en": 900, "de": 500, None: 400, "few": 60}
    for lang, n in strata.items():
        for _ in range(n):
            good = int(draw.random() < 0.8)
            # Bad documents stand out in one or two measures, in some languages more clearly than in others.
            far = 0 if good else draw.choice([0, 20, 40, 60])
            counts = [draw.randrange(30) + far * (draw.random() < 0.7) for _ in range(4)]
            rows.append((len(rows), lang, 1000, 1000, counts[0], counts[1], counts[2], 1000, counts[3], good))
    columns = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, quality int"
    docs = spark.createDataFrame(rows, columns)
    drawn = {r[0]: r[1] for r in docs.select("doc_id", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(3)) == 0).collect()}
    plain_rows = [(r[1], r[9], drawn[r[0]], dict(zip(RULES, (r[4], r[5], r[6], r[8], 20)))) for r in rows]
    for limit in (0.05, 0.1):
        found = {tuple(r) for r in cutoffs(docs.drop("quality"), docs.select("doc_id", "quality"), limit).collect()}
        assert found == plain_cutoffs(plain_rows, list(strata), limit, 0.05)
        assert {"en", "de"} <= {lang for lang, _, _ in found} and "few" not in {lang for lang, _, _ in found}


def made_up(n, seed):
    draw = random.Random(seed)
    good = lambda: " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.4 else "".join(draw.choice("aeinrst") for _ in range(5)) for _ in range(80))
    junk = lambda: " ".join("".join(draw.choice("aeinrst") for _ in range(5)) + draw.choice(["$$$", "###"]) for _ in range(80))
    return [(i, junk() if i % 5 == 0 else good(), "en" if i % 2 else None) for i in range(n)]


def test_rules_and_importance_reject_junk_and_keep_held_out_good_texts(spark):
    docs = spark.createDataFrame(made_up(4000, 1), "doc_id long, text string, lang string").cache()
    labels = docs.where("doc_id < 3000").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    for verdicts in (apply_rules(docs, labels), importance_sample(docs, labels)):
        kept = {r["doc_id"]: r["kept"] for r in verdicts.collect() if r["doc_id"] >= 3000}
        good = [k for i, k in kept.items() if i % 5]
        assert sum(good) >= 0.97 * len(good) and sum(kept.values()) - sum(good) <= 2


def test_no_labels_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c " * 40, "en", 1), (1, "a b c " * 40, "en", 1), (2, None, None, 2), (None, "x y", "en", 3), (4, " ".join(map(str, range(60))), "xx", 4)], "doc_id long, text string, lang string, kept int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted((str(r["doc_id"]), r["kept"]) for r in apply_rules(docs, labels).collect()) == [("1", False), ("1", False), ("2", False), ("4", True), ("None", False)]
    assert keep_quality(docs, labels).count() == 5
    assert apply_rules(docs.limit(0), labels).count() == 0 and importance_sample(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("values", [[5.0] * 9, [1.0, 2.0, 2.0, 3.0], [float(i * i) for i in range(300)], [1.0, math.nextafter(1.0, 2)], [-1e300, 0.0, 1e-300, 1.0]])
def test_nth_largest(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").cache()
    for n in {1, len(values) // 2, len(values) - 1} - {0}:
        assert nth_largest(df, "v", n / len(values), bins=7) == sorted(values)[-n]
