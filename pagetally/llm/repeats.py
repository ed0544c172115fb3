"""Removal of passages that repeat across documents, by seeding and extending.

Every run of ``min_words`` words (a window) has a seed: of the ``SEED_WORDS``-word runs
inside it, that with the smallest hash. Equal windows have equal seeds, so documents that
share a passage meet at its seeds (winnowing). There a match is extended both ways, over the
stretch of all neighbouring windows with this seed. Equal stretches match as a whole; where
those of one seed differ, which is at the ends of a passage, their windows are compared one
by one. Matches that touch make up a maximal repeat.

All comparisons are aggregates that keep the smallest ``doc_id`` of a key, never pairs of
documents, so a passage may stand in any share of the corpus. Keys are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.sources.sinks import stored

SEED_WORDS = 5
#: Bytes of text handled at once, to bound memory.
BYTES_AT_ONCE = 1 << 22
#: ASCII white space, which parts words.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: An odd factor for the bytes of a word.
FACTOR = 0x5851F42D4C957F2D
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
#: Odd factors for the parts of a hash.
FACTORS = np.random.default_rng(13).integers(0, 1 << 63, SEED_WORDS + 2, np.uint64) << np.uint64(1) | np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts (binary, without nulls), and each text's number of words."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    word = ~IS_SPACE[data]
    tops = offsets - offsets[0]
    breaks = np.ones(size + 1, bool)  # places next to white space or between texts
    breaks[1:-1] = ~word[:-1] | ~word[1:]
    breaks[tops] = True
    starts, ends = np.flatnonzero(word & breaks[:-1]), np.flatnonzero(word & breaks[1:]) + 1
    # A polynomial of the word's bytes, as a difference of sums from the first text on.
    powers, inverses = _powers(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:size], out=sums[1:])
    hashes = _mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, tops))


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """The powers of an odd factor and of its inverse, up to ``size`` at least."""
    if len(_tables[0]) <= size:
        for i, factor in enumerate((FACTOR, pow(FACTOR, -1, 1 << 64))):
            _tables[i] = np.cumprod(np.append(np.uint64(1), np.full(max(size, BYTES_AT_ONCE), factor, np.uint64)), dtype=np.uint64)
    return _tables


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    if length <= SEED_WORDS:
        parts, offsets = words, range(length)
    else:  # out of shorter runs that cover it
        parts, offsets = runs(words, SEED_WORDS), [*range(0, length - SEED_WORDS, SEED_WORDS), length - SEED_WORDS]
    total = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in offsets if len(total) else ():
        total = _mixed(total + parts[i : i + len(total)]) if length > SEED_WORDS else total + parts[i : i + len(total)] * FACTORS[i]
    return _mixed(total)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def seeds(words: np.ndarray, sizes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Seeds of texts that stand one after another, each with the stretch of windows it stands for.

    ``words`` are hashes, ``sizes`` the texts' numbers of words. Returns the hashes of all
    windows, the seeds' hashes, the stretches' hashes, each stretch's first window, its number
    of windows and its text.
    """
    windows, low = runs(words, min_words), runs(words, min(SEED_WORDS, min_words))
    reach, most = 1, max(min_words - SEED_WORDS, 0) + 1
    while reach < most:  # the smallest of so many neighbours
        step = min(reach, most - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    # Windows over the end of a text are none.
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(windows)]
    own = np.flatnonzero(np.arange(min_words, min_words + len(windows)) <= ends[text])
    new = np.ones(len(own), bool)
    new[1:] = (low[own[1:]] != low[own[:-1]]) | (text[own[1:]] != text[own[:-1]])
    # Only where a seed repeats within its window can a stretch be longer than its reach; it is cut.
    at = np.arange(len(own))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % most == 0
    first, counts = own[new], np.diff(np.append(at[new], len(own)))
    # The first and last window cover the whole stretch.
    stretch = _mixed(_mixed(windows[first] + counts.astype(np.uint64)) + windows[first + counts - 1])
    return windows, low[first], stretch, first, counts, text[first]


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with their words' hashes and their texts' numbers of words."""
    ends = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy())
    at = 0
    while at < len(batch):
        low = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, low + BYTES_AT_ONCE, "right")))
        some = batch.slice(at, end - at)
        yield some, *word_hashes(some["text"])
        at = end


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``(stretch, first, last, varied)``: stretches in several documents, or whose seed has several stretches.

    ``first`` and ``last`` are the smallest and largest ``doc_id`` that has the stretch.
    """

    def seeded(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some, words, sizes in _parts(batch):
                _, seed, stretch, _, _, text = seeds(words, sizes, min_words)
                ids = some["doc_id"].to_numpy()[text]
                # Copies within a part are combined here, so that common passages send few rows.
                order = np.lexsort((ids, stretch))
                new = np.flatnonzero(np.diff(stretch[order], prepend=~stretch[order[:1]]))
                own = order[new]
                yield pa.record_batch([_signed(seed[own]), _signed(stretch[own]), pa.array(ids[own]), pa.array(np.maximum.reduceat(ids[order], new) if len(new) else ids)], ["seed", "stretch", "low", "high"])

    found = docs.mapInArrow(seeded, "seed long, stretch long, low long, high long").repartition("seed")
    found = found.groupBy("seed", "stretch").agg(F.min("low").alias("first"), F.max("high").alias("last"))
    of_seed = Window.partitionBy("seed")
    varied = F.min("stretch").over(of_seed) != F.max("stretch").over(of_seed)
    return found.withColumn("varied", varied).where("varied or first < last").drop("seed")


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, mark)`` for each stretch of each document."""

    def marked(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some, words, sizes in _parts(batch):
                _, _, stretch, _, _, text = seeds(words, sizes, min_words)
                yield pa.record_batch([pa.array(some["doc_id"].to_numpy()[text]), _signed(stretch)], ["doc_id", "mark"])

    return docs.mapInArrow(marked, "doc_id long, mark long")


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, mark)`` for the single windows of the stretches in ``docs(doc_id, text, asked)``."""

    def marked(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some, words, sizes in _parts(batch.filter(batch["asked"].is_valid())):
                windows, _, stretch, start, counts, text = seeds(words, sizes, min_words)
                asked = _listed(stretch, text, some["asked"])
                own = _ranges(start[asked], counts[asked])
                yield pa.record_batch([pa.array(some["doc_id"].to_numpy()[np.repeat(text[asked], counts[asked])]), _signed(windows[own])], ["doc_id", "mark"])

    return docs.mapInArrow(marked, "doc_id long, mark long").distinct()


def _listed(values: np.ndarray, text: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value stands in the list of its text."""
    listed = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()).astype(np.uint64)
    return np.isin(values + text.astype(np.uint64) * FACTORS[0], lists.flatten().to_numpy().view(np.uint64) + listed * FACTORS[0])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _earlier(marks: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows of ``marks(doc_id, mark)`` whose mark a smaller ``doc_id`` has too, by ``firsts(known, first)``."""
    return marks.join(firsts, F.expr("mark = known and first < doc_id")).select("doc_id", "mark")


def drop_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` without the words that repeat an earlier document.

    A word goes if any run of ``min_words`` words over it also stands in a document with a
    smaller ``doc_id``. Whether it does is judged on the texts as they are given. Words are
    runs without ASCII white space, compared as they are.

    Returns ``doc_id``, ``text`` (the words that stay, one blank between them), ``n_words``
    (before) and ``repeats``, the maximal runs of removed words as ``start`` and ``end``
    (exclusive). Null texts have no words. Rows that share a ``doc_id`` don't count as earlier
    than each other; those without one lose nothing. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    known = docs.where("doc_id is not null")
    passages = stored(_passages(known, min_words), "passages")
    whole = _earlier(_stretches(known, min_words), passages.where("first < last").select(F.col("stretch").alias("known"), "first"))

    # A stretch's first document stands for all that have it: the others lose the whole stretch.
    asked = passages.where("varied").groupBy(F.col("first").alias("id")).agg(F.collect_set("stretch").alias("asked"))
    windows = stored(_windows(docs.join(asked, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "asked"), min_words), "passage-ends")
    firsts = windows.groupBy(F.col("mark").alias("known")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    single = _earlier(windows, firsts.where("first < last").drop("last"))

    marks = whole.union(single).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("mark").alias("marks"))
    return _kept(docs.join(marks, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "marks"), min_words)


def _kept(docs: DataFrame, min_words: int) -> DataFrame:
    """What stays of ``docs(doc_id, text, marks)`` without the stretches and windows in ``marks``."""

    def cut(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            clean = batch.filter(batch["marks"].is_null())
            for at in range(0, len(clean), 256):
                yield _rows(clean.slice(at, 256), [[]] * len(clean.slice(at, 256)))
            for some, words, sizes in _parts(batch.filter(batch["marks"].is_valid())):
                yield _rows(some, _spans(words, sizes, some["marks"], min_words))

    return docs.mapInArrow(cut, "doc_id long, text string, n_words long, repeats array<struct<start:int,end:int>>")


def _rows(docs: pa.RecordBatch, repeats: list[list[tuple[int, int]]]) -> pa.RecordBatch:
    """Result rows for some texts and the spans of words to remove."""
    texts, sizes = [], []
    for text, spans in zip(docs["text"], repeats):
        words = text.as_py().split()
        sizes.append(len(words))
        for start, end in reversed(spans):
            del words[start:end]
        texts.append(b" ".join(words))
    spans = pa.array([[{"start": s, "end": e} for s, e in own] for own in repeats], SPANS)
    return pa.record_batch([docs["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), spans], ["doc_id", "text", "n_words", "repeats"])


def _spans(words: np.ndarray, sizes: np.ndarray, marks: pa.ListArray, min_words: int) -> list[list[tuple[int, int]]]:
    """For each text the maximal runs of words under any of its marked stretches or windows."""
    windows, _, stretch, start, counts, text = seeds(words, sizes, min_words)
    whole = _listed(stretch, text, marks)
    rest = _ranges(start[~whole], counts[~whole])
    single = rest[_listed(windows[rest], np.repeat(text[~whole], counts[~whole]), marks)]
    edges = np.zeros(len(words) + 1, np.int64)
    for first, last in ((start[whole], start[whole] + counts[whole] - 1), (single, single)):
        np.add.at(edges, first, 1)
        np.add.at(edges, last + min_words, -1)
    covered = (np.cumsum(edges) > 0)[:-1]
    tops = np.cumsum(sizes)
    out: list[list[tuple[int, int]]] = []
    for low, high in zip(tops - sizes, tops):
        at = np.flatnonzero(np.diff(covered[low:high], prepend=False, append=False)).tolist()
        out.append(list(zip(at[::2], at[1::2])))
    return out
