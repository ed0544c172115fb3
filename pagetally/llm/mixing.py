"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, cut into equal
blocks. Slots of one block each are dealt to the sources by a golden-ratio sequence
mapped through their cumulative shares, so every stretch of the schedule is close
to the target mix. The r-th slot of a source takes its r-th block, and the stream
starts again where a source is taken more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.text import words
from pagetally.sources.sinks import stored

#: Points of the sequence lie on so many marks; the step is the odd number nearest to their golden section.
MARKS = 1 << 31
STEP = 1327217885
CHUNK = 1 << 16
CELLS = 1 << 12
BUCKETS = 1 << 12


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, block_words: int = 4096, seed: int = 7) -> DataFrame:
    """How many words of every row of ``docs(doc_id, text, source)`` the mix takes.

    Sources in code-point order, null last, have the given weights, repeating. They
    share as many words as all documents have. A target stops at ``max_repeats``
    times its source's size and the rest is shared by the others, by weight.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words,
    repeats counted). A null text has no words, and rows without words take none.
    Repeated rows count each for itself. Reruns agree, since the order depends on
    ``doc_id`` and ``seed`` alone.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.size(words("text")).cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "sizes"
    )
    sources = stored(_targets(sizes, weights, max_repeats, block_words), "mix-sources")
    slots = stored(_schedule(sources), "mix-slots")
    return _taken(_streams(sizes, sources), slots, block_words)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` takes it, with all its columns.

    A document that the mix takes in part is kept whole if that is at least half of
    it. Rows without words take no part. Rows that share a ``doc_id`` appear as often
    as the one taken most.
    """
    plan = mix(docs, **options).where("taken > 0").select(F.col("doc_id").alias("mix_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    plan = plan.groupBy("mix_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    row = F.struct(*[F.col(f"d.`{c}`") for c in docs.columns]).alias("row")
    joined = docs.alias("d").join(plan, F.col("d.doc_id").eqNullSafe(F.col("mix_id")))
    return joined.select(row, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def _targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int, block_words: int) -> DataFrame:
    """One row for each source: its size, target, share of the schedule and blocks."""
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    s = s.withColumn("s", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    s = s.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.expr(f"s % {len(weights)}")])
    # Sources that reach their cap at the lowest price per weight fill up first. The price
    # is right from the first source on that stays below its cap.
    s = s.withColumn("cap", F.col("source_size") * float(max_repeats)).withColumn("full_at", F.expr("cap / weight"))
    order = Window.orderBy("full_at", "s")
    so_far, all_rows = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    s = s.withColumn("capped", F.sum("cap").over(so_far) - F.col("cap"))
    s = s.withColumn("open", F.sum("weight").over(all_rows) - F.sum("weight").over(so_far) + F.col("weight"))
    s = s.withColumn("price", (F.sum("source_size").over(all_rows) - F.col("capped")) / F.col("open"))
    s = s.withColumn("place", F.row_number().over(order))
    s = s.withColumn("price", F.min(F.when(F.col("full_at") >= F.col("price"), F.struct("place", "price"))).over(all_rows)["price"])
    s = s.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * F.col("price"), "cap")))
    s = s.withColumn("words", F.round("target").cast("long"))
    s = s.withColumn("blocks", F.expr(f"source_size div {block_words} + if(source_size % {block_words} > 0, 1, 0)"))
    s = s.withColumn("passes", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
    s = s.withColumn("rest", F.expr("words - passes * source_size"))
    s = s.withColumn("slots", F.expr(f"passes * blocks + rest div {block_words} + if(rest % {block_words} > 0, 1, 0)"))
    upto = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("to", F.floor(F.sum("slots").over(upto) / F.greatest(F.sum("slots").over(all_rows), F.lit(1)) * MARKS))
    return s.withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("s")), F.lit(0))).select(
        "s", "source", "source_size", "target", "blocks", "passes", "rest", "slots", "from", "to"
    )


def _schedule(sources: DataFrame) -> DataFrame:
    """``(slot, s, block, until)``: which block each slot takes, up to which word of the source's stream."""
    spark = sources.sparkSession
    n = sources.agg(F.sum("slots")).first()[0] or 0
    points = spark.range(n).select(F.col("id").alias("slot"), F.expr(f"(id % {MARKS}) * {STEP} % {MARKS}").alias("mark"))
    width = MARKS // CELLS
    # A source lies in few cells, so points meet only the sources near them.
    cells = sources.where("to > from").select("s", "from", "to", F.explode(F.expr(f"sequence(from div {width}, (to - 1) div {width})")).alias("cell"))
    dealt = points.withColumn("cell", F.expr(f"mark div {width}")).join(cells, "cell").where("mark >= from and mark < to")
    # Ranks within a source: count by chunk, add up the chunks, then number each chunk's own.
    dealt = dealt.select("slot", "s", F.expr(f"slot div {CHUNK}").alias("chunk"))
    counts = dealt.groupBy("s", "chunk").count()
    before = counts.select("s", "chunk", (F.sum("count").over(Window.partitionBy("s").orderBy("chunk")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("s", "chunk").orderBy("slot")) - 1
    ranked = dealt.join(before, ["s", "chunk"]).select("slot", "s", (F.col("before") + own).alias("rank"))
    # The sequence may deal a source a few slots less than its share; they follow at the end.
    given = counts.groupBy("s").agg(F.sum("count").alias("given"))
    short = sources.select("s", "slots").join(given, "s", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
    late = short.select((F.lit(n) + F.col("s")).alias("slot"), "s", F.explode(F.expr("sequence(given, slots - 1)")).alias("rank"))
    return ranked.union(late).join(sources.select("s", "slots", "blocks", "passes", "rest", "source_size"), "s").where("rank < slots").select(
        "slot", "s", F.expr("rank % blocks").alias("block"),
        F.expr("if(rank div blocks = passes, rest, source_size)").alias("until"),
    )


def _streams(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Every document with the place of its first word in its source's shuffled stream."""
    own = sources.select("s", F.col("source").alias("name"), "source_size", "target")
    docs = sizes.join(own, F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", F.shiftrightunsigned("draw", 52).cast("int"))
    # A running sum in two steps, so that a large source isn't one task's work.
    sums = docs.groupBy("s", "bucket").agg(F.sum("size").alias("n"))
    before = sums.select("s", "bucket", (F.sum("n").over(Window.partitionBy("s").orderBy("bucket")) - F.col("n")).alias("before"))
    within = Window.partitionBy("s", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return docs.join(before, ["s", "bucket"]).withColumn("at", F.col("before") + F.sum("size").over(within) - F.col("size"))


def _taken(docs: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Join the documents' blocks with the slots that take them."""
    some = docs.where("size > 0")
    reach = F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")
    parts = some.select("s", "doc_id", "size", "source_size", "target", "at", F.explode(reach).alias("block"))
    end = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words, F.coalesce("until", F.lit(0)))
    words_taken = F.greatest(end - F.greatest("at", F.col("block") * block_words), F.lit(0))
    taken = parts.join(slots.drop("slot"), ["s", "block"], "left").groupBy("s", "at", "doc_id", "size", "source_size", "target").agg(
        F.coalesce(F.sum(words_taken), F.lit(0)).alias("taken")
    )
    columns = ["doc_id", "size", "source_size", "target"]
    return taken.select(*columns, "taken").union(docs.where("size = 0").select(*columns, F.lit(0).cast("long")))
