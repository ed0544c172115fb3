"""Quality rules with risk-controlled thresholds.

Each rule rejects documents in which a measure, such as the share of symbols, is at
or above a cutoff. Cutoffs are not set by hand: some labelled documents propose them,
others show how often they reject good ones, and an exact binomial test admits only
rules whose true rate of false rejection is below a limit. Each stratum (language) gets
its own cutoffs, since what is normal differs between them.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.text import words
from pagetally.sources.sinks import stored

#: Characters that prose has few of.
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
#: Measures per thousand; a document is rejected if any is at or above its stratum's cutoff.
RULES = {
    "symbols": "1000 * n_symbols / n_words",
    "duplicate_lines": "1000 * n_dup_lines / n_lines",
    "repeated_words": "1000 * n_repeat_words / n_words",
    "capitals": "1000 * n_capitals / word_chars",
    "word_length": "1000 * least(word_chars / n_words, 50) / 50",
}


def measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs(doc_id, text, lang)``. A null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    rows = docs.select("doc_id", "lang", text.alias("text"), words("text").alias("w"), lines.alias("lines"))
    # Three-word windows with their places, equal ones next to each other.
    hashes = F.transform("w", lambda x: F.xxhash64(x))
    rows = rows.withColumn("h", hashes)
    window = F.transform(
        F.sequence(F.lit(0), F.size("h") - 3),
        lambda i: F.struct(F.xxhash64(F.get("h", i), F.get("h", i + 1), F.get("h", i + 2)).alias("h"), i.alias("at")),
    )
    rows = rows.withColumn("runs", F.when(F.size("h") > 3, F.sort_array(window)))
    again = F.filter("runs", lambda x, i: (x["h"] == F.get("runs", i - 1)["h"]) | (x["h"] == F.get("runs", i + 1)["h"]))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("again", lambda at, i: F.least(F.coalesce(F.get("again", i + 1) - at, F.lit(3)), F.lit(3))), F.lit(0), lambda total, n: total + n
    )
    count = lambda kept: F.length("text") - F.length(F.translate("text", kept, ""))
    return rows.select(
        "doc_id", "lang", F.size("w").cast("long").alias("n_words"), F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        count(SYMBOLS).cast("long").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"),
        count(string.ascii_uppercase).cast("long").alias("n_capitals"),
    )


def cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """``(lang, rule, cutoff)``: the proven rules of each stratum and their cutoffs.

    ``labels(doc_id, quality)`` has 1 for good documents and 0 for bad ones. With the
    given confidence, the rules together reject at most ``limit`` of the good documents
    of every stratum.

    A third of the labelled documents, drawn by a hash of their ids, proposes a sequence
    of rules (``proposals``). The others prove it: the first rule alone, the first two
    together and so on, until the good documents rejected so far are too many for the
    limit. Each step rejects all that the one before it does, so testing in this order
    needs no correction; the error is split evenly over the strata (Bonferroni). With
    four strata, 86 good documents without a false rejection prove a rule. A stratum
    with fewer gets no cutoff.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality in (0, 1)").withColumnRenamed("doc_id", "known_id")
    proposes = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(3)) == 0
    rows = measured.where("n_words > 0").join(known, F.col("doc_id") == F.col("known_id")).select("lang", "quality", proposes.alias("proposes"), _values().alias("values"))
    rows = stored(rows, "labelled-measures")
    rules = stored(proposals(rows.where("proposes")), "proposed-rules")
    error = (1 - confidence) / max(1, rules.count())
    good = _first_failed(rows.where("not proposes and quality = 1"), rules)
    rejected = F.array(*[F.count_if(F.col("step").between(1, i + 1)) for i in range(len(RULES))])
    tested = good.groupBy("lang").agg(F.count("*").alias("n"), rejected.alias("rejected"), F.first("rules").alias("rules"))
    steps = tested.select("lang", "n", "rejected", F.posexplode("rules").alias("at", "own")).select("lang", "n", F.get("rejected", F.col("at")).alias("k"), "own.rule", "own.cutoff")
    # More false rejections than expected at the limit never pass, so long sums are not needed.
    return steps.where(F.col("k") <= limit * F.col("n")).where(binomial_tail("k", "n", limit) <= error).select("lang", "rule", "cutoff")


def proposals(rows: DataFrame) -> DataFrame:
    """``(lang, rules)``: for each stratum an array of ``(rule, cutoff)``, the most useful first.

    Of ``rows(lang, quality, values)``, each rule gets the cutoff with the best balance:
    the share of bad documents rejected less ten times that of good ones. The highest is
    taken of equals. Rules stand in order of their balance, then name, and one stays
    only if its balance is above 0 over the documents that no rule before it rejects.
    """
    counts = rows.select("lang", "quality", F.explode("values").alias("v")).groupBy("lang", "v.rule", F.col("v.value").alias("cutoff")).agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    )
    # Documents at or above each value are those that it would reject as a cutoff.
    by_rule = Window.partitionBy("lang", "rule")
    beyond = by_rule.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    share = lambda part: F.sum(part).over(beyond) / F.greatest(F.sum(part).over(by_rule), F.lit(1))
    tried = counts.select("lang", "rule", "cutoff", (share("bad") - 10 * share("good")).alias("balance")).where("balance > 0")
    best = tried.groupBy("lang", "rule").agg(F.max(F.struct("balance", "cutoff")).alias("best"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("best.balance")).alias("order"), "rule", "best.cutoff")))
    rules = best.groupBy("lang").agg(F.transform(ranked, lambda r: F.struct(r["rule"].alias("rule"), r["cutoff"].alias("cutoff"))).alias("rules"))

    counted = lambda quality, step: F.count_if((F.col("quality") == quality) & (F.col("step") == step if step else F.lit(True)))
    gain = lambda step: counted(0, step) / F.greatest(counted(0, 0), F.lit(1)) - 10 * counted(1, step) / F.greatest(counted(1, 0), F.lit(1))
    gains = _first_failed(rows, rules).groupBy("lang").agg(F.array(*[gain(i + 1) for i in range(len(RULES))]).alias("gains"), F.first("rules").alias("rules"))
    return gains.select("lang", F.filter("rules", lambda r, i: F.get("gains", i) > 0).alias("rules"))


def _first_failed(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` with their stratum's ``rules`` and, as ``step``, which of them is the first to reject the row; 0 if none."""
    own = rows.join(rules.withColumnRenamed("lang", "stratum"), F.col("lang").eqNullSafe(F.col("stratum"))).drop("stratum")
    fails = F.transform("rules", lambda r: F.exists("values", lambda v: (v["rule"] == r["rule"]) & (v["value"] >= r["cutoff"])))
    return own.withColumn("step", F.array_position(fails, True))


def binomial_tail(k: str, n: str, rate: float):
    """The exact probability of at most ``k`` hits in ``n`` trials at this rate."""
    odds = rate / (1 - rate)
    none = F.col(n) * F.log(F.lit(1 - rate))
    # Each term follows from the one before it; logarithms keep large n from vanishing.
    step = lambda acc, i: F.struct(
        (acc["term"] + F.log((F.col(n) - i + 1) / i * odds)).alias("term"),
        (acc["total"] + F.exp(acc["term"] + F.log((F.col(n) - i + 1) / i * odds))).alias("total"),
    )
    terms = F.when(F.col(k) > 0, F.sequence(F.lit(1).cast("long"), F.col(k))).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, F.struct(none.alias("term"), F.exp(none).alias("total")), step, lambda acc: acc["total"])


def apply_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """Measure every row of ``docs(doc_id, text, lang)`` and judge it.

    ``base_failed`` is true below 50 words, or if over half of the words are in
    repeated three-word windows. ``kept`` is false for those and for documents that
    reach a cutoff of their stratum; ``failed_rules`` names the rules. Null languages
    are a stratum of their own. Repeated rows get equal results.
    """
    measured = stored(measures(docs), "measures")
    limits = cutoffs(measured, labels, limit, confidence).groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    judged = measured.join(stored(limits, "cutoffs").withColumnRenamed("lang", "stratum"), F.col("lang").eqNullSafe(F.col("stratum")), "left")
    failed = F.transform(F.filter(_values(), lambda v: v["value"] >= F.col("cutoffs")[v["rule"]]), lambda v: v["rule"])
    judged = judged.withColumn("failed_rules", F.coalesce(F.when(F.col("n_words") > 0, failed), F.array().cast("array<string>")))
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def _values():
    """All measures of a row with words, as an array of ``(rule, value)``."""
    return F.array(*[F.struct(F.lit(rule).alias("rule"), F.expr(f"cast({value} as long)").alias("value")) for rule, value in RULES.items()])
