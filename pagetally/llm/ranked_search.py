"""Ranked lexical search: the best-scoring documents for each of a set of queries.

Documents are cut into blocks. A block has one list of postings for each query term,
in falling order of their share of the score (impact), and the terms of each document
for direct access. The lists of a query are read side by side with the Best Position
Algorithm: every document met is scored in full at once, and its places in all lists
count as seen. The best position of a list is the last one before which nothing is
unseen. No document still unseen can score more than the impacts at the best positions
together, so reading ends when that sum is below the k-th best score. It goes on while
the two are equal, so ties are never lost.

A task carries its best scores from block to block, which ends reading ever earlier,
and returns at most ``k`` rows for a query.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from pagetally.sources.sinks import stored

#: Turns A-Z into lower case and ASCII other than letters and digits into blanks.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
#: Queries searched at once. More are searched in further passes, so tasks hold the terms of so many at most.
QUERIES_AT_ONCE = 2000
#: Documents in a block.
BLOCK = 8192
#: Places read in each list in the first round; every further round reads twice as many.
FIRST_READ = 16
#: Stands for a missing ``doc_id``; it ranks last.
NO_ID = np.iinfo(np.int64).max


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each item of ``queries(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0; integer BM25 with
    k1 = 1 and b = 0.5). Equal scores rank by ascending ``doc_id``, rows without one last.
    Null texts have no terms, and an item without matches has no rows. Rows that share an
    ``item_id`` are one item with the terms of all. Repeated documents each count and
    rank for themselves. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    items = queries.groupBy("item_id").agg(F.array_join(F.collect_set(F.col("text").cast("string")), " ").cast("binary").alias("text"))
    blocks = _blocks(items.toLocalIterator(), QUERIES_AT_ONCE)
    first = _search_all(docs, next(blocks, []), k, queries.schema["item_id"].dataType)
    return reduce(DataFrame.unionByName, (_search_all(docs, some, k, queries.schema["item_id"].dataType) for some in blocks), first)


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    while some := list(itertools.islice(rows, size)):
        yield some


def _search_all(docs: DataFrame, items: list, k: int, id_type: DataType) -> DataFrame:
    """The results of some queries over all documents."""
    texts = [set(split_terms(bytes(r["text"]))) for r in items]
    terms = {t: i for i, t in enumerate(sorted(set().union(*texts)))}
    wanted = [np.array(sorted(terms[t] for t in own), np.int64) for own in texts]

    postings = stored(_postings(docs, terms), "search-postings")
    total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each query term at most.
    held = {r["term"]: r["docs"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(terms))], np.int64)

    def searched(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]  # scores and documents of each item
        for batch in it:
            for at in range(0, len(batch), BLOCK):
                block = ImpactBlock(batch.slice(at, BLOCK), weights, *total)
                best = [block.search(own, k, *found) for own, found in zip(wanted, best)]
        for item, (scores, ids) in enumerate(best):
            yield pa.record_batch([pa.array(np.full(len(ids), item, np.int32)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    found = postings.where("size(terms) > 0").select("doc_id", "n", "terms", "times").mapInArrow(searched, "item int, doc_id long, score long")
    # Tasks are merged in groups first, as their number grows with the documents.
    for group in (["item", F.spark_partition_id() % 256], ["item"]):
        best = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], StructType([StructField("item", IntegerType()), StructField("item_id", id_type)]))
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms and which of ``terms`` it has how often."""

    def counted(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for at in range(0, len(batch), 1024):
                some = batch.slice(at, 1024)
                lengths, own = [], []
                for text in some["text"]:
                    words = split_terms(text.as_py() or b"")
                    lengths.append(len(words))
                    own.append(Counter(x for x in map(terms.get, words) if x is not None))
                offsets = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array([x for c in own for x in part(c)], pa.int32())) for part in (Counter.keys, Counter.values)]
                yield pa.record_batch([some["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(counted, "doc_id long, n long, terms array<int>, times array<int>")


class ImpactBlock:
    """Impact-ordered lists over some documents, with direct access to each document's terms."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        lists = batch["terms"]
        self.sizes = np.diff(lists.offsets.to_numpy())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = lists.flatten().to_numpy().astype(np.int64)
        times = batch["times"].flatten().to_numpy().astype(np.int64)
        norm = 50 + 50 * batch["n"].to_numpy() * n_docs // n_terms
        self.impacts = weights[self.terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(norm, self.sizes)))
        self.ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        self.docs = np.repeat(np.arange(len(batch)), self.sizes)
        self.order = np.lexsort((self.docs, -self.impacts, self.terms))
        self.bounds = np.searchsorted(self.terms[self.order], np.arange(len(weights) + 1))
        self.places = np.empty(len(self.order), np.int64)
        self.places[self.order] = np.arange(len(self.order))

    def search(self, wanted: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best documents, out of the given ones and those of this block."""
        starts, ends = self.bounds[wanted], self.bounds[wanted + 1]
        starts, ends, wanted = (x[ends > starts] for x in (starts, ends, wanted))
        asked = np.zeros(len(self.bounds), bool)
        asked[wanted] = True
        # The item's lists stand one after another in ``seen``.
        shift = np.zeros(len(self.bounds), np.int64)
        tops = np.cumsum(ends - starts)
        lows = tops - (ends - starts)
        shift[wanted] = lows - starts
        seen = np.zeros(tops[-1] if len(tops) else 0, bool)
        met = np.zeros(len(self.sizes), bool)
        best, read, step = lows.copy(), 0, FIRST_READ
        while (best < tops).any():
            # Sorted access: the next places of every list.
            here = np.concatenate([self.order[s + read : min(s + read + step, e)] for s, e in zip(starts, ends)])
            new = np.unique(self.docs[here])
            new = new[~met[new]]
            met[new] = True
            # Direct access: all query terms of the documents met.
            sizes = self.sizes[new]
            at = np.arange(sizes.sum()) + np.repeat(self.starts[new] - np.cumsum(sizes) + sizes, sizes)
            own = np.repeat(np.arange(len(new)), sizes)
            used = asked[self.terms[at]]
            at, own = at[used], own[used]
            totals = np.zeros(len(new), np.int64)
            np.add.at(totals, own, self.impacts[at])
            seen[self.places[at] + shift[self.terms[at]]] = True
            scores, ids = np.concatenate([scores, totals[totals > 0]]), np.concatenate([ids, self.ids[new[totals > 0]]])
            top_k = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top_k], ids[top_k]
            # Best positions: up to the first unseen place of each list.
            for i, top in enumerate(tops):
                rest = seen[best[i] : top]
                best[i] = top if rest.all() else best[i] + rest.argmin()
            open_ = best < tops
            last = np.maximum(best - 1, lows)[open_]
            limit = self.impacts[self.order[last - lows[open_] + starts[open_]]].sum()
            if len(scores) == k and limit < scores[-1]:
                break
            read, step = read + step, 2 * step
        return scores, ids

