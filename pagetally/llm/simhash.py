"""Near-duplicate detection by SimHash fingerprints.

A text's fingerprint has a bit for each bit of its shingles' 64-bit hashes: set
where over half of the hashes have it set. Texts whose fingerprints differ in
few bits are linked, and linked texts form groups.

Links are found by deletion variants. A fingerprint is cut into so few segments
that of two linked ones some segment differs in at most one bit. Each segment is
indexed once for each of its bits with that bit left out, so linked fingerprints
share an index key; an equality join finds the candidates and a bit count
verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagetally.llm.components import connected_components
from pagetally.sources.sinks import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer.

    Words are runs without ASCII white space; A-Z count as lower case. Shingles
    count as often as they occur. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    ends = [*gaps[len(gaps) - n + 1 :].tolist(), len(joined)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory of very long texts
        hashes = np.fromiter(
            (xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])),
            "<u8",
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs(doc_id, text)``; ``fp`` holds the 64 bits as a long."""

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([batch["doc_id"], pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(batches, "doc_id long, fp long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The near-duplicate group of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group. A null text counts as
    empty, and empty texts form a group like any other copies. Repeated rows get
    equal results. Other columns are ignored; no rows give no rows.
    """
    fps = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("low"))
    classes = distinct
    if max_distance > 0:
        # Neighbours that differ only within a few adjacent bits collapse first. Dense
        # groups of near copies then need no links among themselves in the next step.
        classes = _merged(distinct.withColumn("class", F.col("fp")), _adjacent_links(distinct, min(max_distance, 4)))
        classes = _merged(classes, _variant_links(stored(classes, "classes"), max_distance))
        lowest = classes.groupBy("class").agg(F.min("low").alias("component_id"))
        classes = classes.join(lowest.hint("merge"), "class")
    else:
        classes = classes.withColumnRenamed("low", "component_id")
    # These tables grow with the documents. Their files are so small that Spark might send them all to its driver.
    return fps.join(classes.select("fp", "component_id").hint("merge"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest ``doc_id``.

    All columns are kept. Of rows that repeat a ``doc_id`` one stays. Rows without
    a ``doc_id`` can't stand for a group and all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    order = [F.col(f"d.`{c}`").cast("string") for c in docs.columns if c != "doc_id"]
    copy = F.row_number().over(Window.partitionBy("d.doc_id").orderBy(*order or [F.lit(0)]))
    known = docs.alias("d").join(first.hint("merge"), F.col("d.doc_id") == F.col("first_id"))
    named = F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("row")
    return known.select(named, copy.alias("copy")).where("copy = 1").select("row.*").unionByName(docs.where("doc_id is null"))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with linked classes merged into one."""
    roots = connected_components(links).withColumnRenamed("node", "class")
    return classes.join(roots.hint("merge"), "class", "left").select("fp", "low", F.coalesce("root", "class").alias("class"))


def _adjacent_links(distinct: DataFrame, width: int) -> DataFrame:
    """Links between fingerprints that are equal but for ``width`` adjacent bits, at most 2 ** width to a key."""
    masks = F.array(*[F.lit(_signed(((1 << width) - 1) << at & (1 << BITS) - 1)) for at in range(0, BITS, width)])
    keyed = distinct.select("fp", F.posexplode(masks).alias("part", "mask"))
    near = keyed.groupBy("part", F.expr("fp & ~mask").alias("key")).agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return near.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b"))


def _variant_links(classes: DataFrame, max_distance: int) -> DataFrame:
    """Links between the classes of fingerprints within ``max_distance`` bits, found by deletion variants."""
    segments = max_distance // 2 + 1
    cuts = [BITS * s // segments for s in range(segments + 1)]
    masks = F.array(*[
        F.lit(_signed(((1 << hi) - (1 << lo)) & ~(1 << bit)))
        for lo, hi in zip(cuts, cuts[1:]) for bit in range(lo, hi)
    ])
    keyed = classes.select("fp", "class", F.posexplode(masks).alias("bit", "mask")).withColumn("key", F.expr("fp & mask")).drop("mask")
    # Near fingerprints share many keys. A pair counts in one of them: in the first segment
    # with at most one difference, where that bit, or else the segment's first, is left out.
    once = [f"(a.bit < {hi} or bit_count((a.fp ^ b.fp) & {_signed((1 << hi) - (1 << lo))}L) > 1)" for lo, hi in zip(cuts[:-2], cuts[1:-1])]
    once.append(f"(a.bit in ({', '.join(map(str, cuts[:-1]))}) or shiftright(a.fp ^ b.fp, a.bit) & 1 = 1)")
    near = f"a.bit = b.bit and a.key = b.key and a.class < b.class and bit_count(a.fp ^ b.fp) <= {int(max_distance)}"
    # Each fingerprint has 64 rows here, but Spark judges the size by the table before that and might broadcast it.
    linked = keyed.alias("a").join(keyed.alias("b").hint("merge"), F.expr(" and ".join([near, *once])))
    return linked.select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits
