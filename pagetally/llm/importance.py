"""Quality selection by importance resampling.

Two generative models count hashed word n-grams: one those of texts known to be
good, one those of all texts. The log ratio of a document's probability under both
is its importance weight. Sampling without replacement by these weights is the
Gumbel top-k trick: add Gumbel noise to each log weight and keep the k largest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.sources.sinks import stored

#: Hash buckets that words and word pairs are counted in. Bucket 0 holds pairs of equal words.
BUCKETS = 1 << 14
#: Labelled good documents that the target model is fitted on, at most.
MAX_TARGETS = 20_000
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
SMOOTHING = 1.0


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of a text's words, runs of punctuation, and pairs of neighbours."""
    tokens = TOKEN.findall((text or "").encode().lower())
    codes = np.fromiter(map(crc32, tokens), np.uint32, len(tokens)).astype(np.uint64)
    pairs = (codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] * np.uint64(0x85EBCA6B)) >> np.uint64(17)
    single = codes % np.uint64(BUCKETS - 1) + np.uint64(1)
    double = np.where(codes[:-1] == codes[1:], np.uint64(0), pairs % np.uint64(BUCKETS - 1) + np.uint64(1))
    return np.concatenate([single, double]).astype(np.int64)


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Log of target over raw probability of each bucket.

    The raw model counts all of ``docs(doc_id, text)``, the target model those
    whose ``doc_id`` is in ``targets``, at most ``MAX_TARGETS`` by hash order.
    """
    ids = targets.where("doc_id is not null").select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGETS).select(F.col("doc_id").alias("target_id"))
    marked = docs.join(F.broadcast(ids), F.col("doc_id") == F.col("target_id"), "left").select(
        F.col("text").cast("string").alias("text"), F.col("target_id").isNotNull().alias("target")
    )

    def counted(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in it:
            for text, target in zip(batch["text"], batch["target"]):
                own = np.bincount(ngrams(text.as_py()), minlength=BUCKETS)
                counts[1] += own
                if target.as_py():
                    counts[0] += own
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])], ["bucket", "target", "raw"])

    rows = marked.mapInArrow(counted, "bucket long, target long, raw long").groupBy("bucket").agg(F.sum("target"), F.sum("raw")).collect()
    counts = np.zeros((2, BUCKETS))
    for bucket, target, raw in rows:
        counts[:, bucket] = target, raw
    if not counts[0].any():
        return np.zeros(BUCKETS)
    smooth = counts + SMOOTHING
    share = smooth / smooth.sum(axis=1, keepdims=True)
    return np.log(share[0] / share[1])


def importance_sample(docs: DataFrame, labels: DataFrame, keep: float | None = None, seed: int = 7) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` and mark those that the sample keeps.

    ``labels(doc_id, quality)`` has 1 for good documents. ``keep`` is the share of
    rows to keep; by default the share of good ones among the labels. Returns
    ``doc_id``, ``log_weight``, ``score`` (with noise, which depends on ``doc_id``
    and ``seed`` alone, so reruns agree) and ``kept``.

    A null text counts as empty and has weight 0. Without good labels all weights
    are 0 and, if ``keep`` is not given, all rows are kept. Rows that tie with the
    last one kept are kept too, so repeated rows get equal results.
    """
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    if keep is None:
        good, known = labels.agg(F.sum((F.col("quality") == 1).cast("long")), F.count("quality")).first()
        keep = good / known if good else 1.0
    table = log_ratios(docs, labels.where("quality = 1"))

    def weighed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            weights = [float(table[ngrams(t.as_py())].sum()) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    uniform = (F.expr(f"pmod(xxhash64(doc_id, {int(seed)}), {1 << 52})") + 0.5) / float(1 << 52)
    scores = texts.mapInArrow(weighed, "doc_id long, log_weight double").withColumn("score", F.col("log_weight") - F.log(-F.log(uniform)))
    scores = stored(scores, "importance")
    return scores.withColumn("kept", F.col("score") >= F.lit(nth_largest(scores, "score", keep)))


def nth_largest(df: DataFrame, column: str, share: float, bins: int = 4096) -> float:
    """The smallest value among the largest ``share`` of a column, exactly.

    Counts values by equal bins and looks again into the bin that holds the rank,
    until that bin has one value; no sort of the whole column is needed.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    rank = round(share * n)
    if not n or rank >= n:
        return float("-inf")
    if rank <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        rows = df.where(F.col(column).between(low, high)).groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        ).collect()
        for row in sorted(rows, key=lambda r: -r["bin"]):
            if rank <= row["n"]:
                break
            rank -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            # Neighbouring floating-point numbers: no bin can part them.
            return high if rank <= df.where(F.col(column) == high).count() else low
        low, high = row["low"], row["high"]
    return low


def keep_quality(docs: DataFrame, labels: DataFrame, keep: float | None = None, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that ``importance_sample`` keeps, with all their columns.

    Rows without a ``doc_id`` are kept, as no label or sample can name them.
    """
    out = importance_sample(docs, labels, keep, seed).where("not kept").select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(out, F.col("doc_id") == F.col("rejected_id"), "left_anti")
