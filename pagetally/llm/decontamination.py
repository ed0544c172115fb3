"""Benchmark decontamination with a distributed positional inverted index.

The index holds a posting ``(term, doc_id, pos)`` for each word of the training
texts that the benchmark uses. Every task writes a segment of it, sorted by term.
A phrase is looked up from its rarest term: the postings of the two rarest terms,
moved back by the terms' offsets, are intersected, and what is left is verified
against the postings of all its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.text import lower_ascii, words
from pagetally.sources.sinks import stored

#: What parts words: ASCII other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after a document's last word, so that its posting tells the document's length.
END = ""


def phrases(benchmark: DataFrame, length: int) -> DataFrame:
    """``(phrase, terms, items)``: each run of ``length`` words of an item once, with the items that have it.

    An item with fewer words is one phrase; one without words has none. Phrases are
    numbered anew each time, so the table must be stored before it is used.
    """
    own = benchmark.select("item_id", words(lower_ascii("text"), GAP).alias("w")).where("size(w) > 0")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1))), lambda i: F.slice("w", i, length))
    return own.select("item_id", F.explode(runs).alias("terms")).groupBy("terms").agg(F.collect_set("item_id").alias("items")).select(
        F.monotonically_increasing_id().alias("phrase"), "terms", "items"
    )


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings of the words in ``vocabulary(word, term)`` over ``docs(doc_id, text)``.

    Term 0 marks the end of each document.
    """
    tokens = docs.select("doc_id", F.posexplode(F.array_append(words(lower_ascii("text"), GAP), F.lit(END))).alias("pos", "word"))
    return stored(tokens.join(vocabulary, "word").select("term", "doc_id", "pos").sortWithinPartitions("term"), "postings")


def search(index: DataFrame, terms: DataFrame, slop: int = 0) -> DataFrame:
    """``(phrase, doc_id, start)`` of every match of the phrases in ``terms(phrase, offset, term)``.

    With ``slop`` 0 a match is the exact phrase. Otherwise each term may be up to
    ``slop`` words away from its place, before or after. Every start that allows this
    is a match; it may lie before the text's first word.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    rare = terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rare = rare.withColumn("rank", F.row_number().over(Window.partitionBy("phrase").orderBy("n", "offset")))
    rare = rare.withColumn("length", F.count("*").over(Window.partitionBy("phrase")))
    rare = stored(rare.withColumn("least", F.min("n").over(Window.partitionBy("phrase"))).where("least > 0"), "phrase-terms")

    def moved(rank: int) -> DataFrame:
        """The postings of the phrases' terms of this rank, as the phrase's start."""
        # A table of its own, so that Spark sees how small it is and needn't shuffle the index.
        own = stored(rare.where(F.col("rank") == rank).select("term", "phrase", "offset", "length").coalesce(1), f"terms-of-rank-{rank}")
        return index.join(own, "term").select("phrase", "length", "doc_id", (F.col("pos") - F.col("offset")).alias("start"))

    first = moved(1)
    if slop:  # the rarest term may itself be out of place
        first = first.withColumn("start", F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop))).distinct()
    else:
        first = first.where("start >= 0")
    second = moved(2).drop("length").withColumnRenamed("start", "other")
    close = F.col("start") == F.col("other") if slop == 0 else F.abs(F.col("start") - F.col("other")) <= slop
    both = first.where("length > 1").join(second.withColumnsRenamed({"phrase": "p", "doc_id": "d"}), (F.col("phrase") == F.col("p")) & (F.col("doc_id") == F.col("d")) & close, "left_semi")
    found = stored(both.union(first.where("length = 1")), "candidates")

    # Only documents with a candidate are looked at again.
    held = stored(found.select(F.col("doc_id").alias("d")).distinct(), "candidate-documents")
    postings = index.where("term > 0").join(held, F.col("doc_id") == F.col("d"), "left_semi").select(F.col("doc_id").alias("d"), F.col("term").alias("t"), "pos")
    wanted = found.join(rare.select("phrase", "offset", "term"), "phrase").withColumn("place", F.col("start") + F.col("offset"))
    near = F.col("pos") == F.col("place") if slop == 0 else F.abs(F.col("pos") - F.col("place")) <= slop
    hits = wanted.join(postings, (F.col("doc_id") == F.col("d")) & (F.col("term") == F.col("t")) & near)
    return hits.groupBy("phrase", "doc_id", "start", "length").agg(F.count_distinct("offset").alias("n")).where("n = length").select("phrase", "doc_id", "start", "length")


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """What every row of ``docs(doc_id, text)`` shares with ``benchmark(item_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match, from its start to the phrase's length), ``n_items`` (items
    with a match), ``items_sha256`` (of their ids as strings, sorted and comma-joined)
    and ``contaminated``. Words are runs of ASCII letters and digits and of all other
    characters beyond ASCII; A-Z count as lower case. Null texts have no words. Rows
    that share a ``doc_id`` share their matches; rows without one are not searched.
    """
    own = stored(phrases(benchmark, length), "phrases")
    terms = own.select("phrase", F.posexplode("terms").alias("offset", "word"))
    listed = terms.select("word").distinct().select("word", F.row_number().over(Window.orderBy("word")).alias("term"))
    vocabulary = stored(listed.union(docs.sparkSession.createDataFrame([(END, 0)], "word string, term int")).coalesce(1), "vocabulary")
    index = build_index(docs, vocabulary)
    found = stored(search(index, terms.join(vocabulary, "word").select("phrase", "offset", "term"), slop), "matches")

    places = found.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
    if slop:  # places before the first word or after the last are none
        ends = index.where("term = 0").select(F.col("doc_id").alias("d"), F.col("pos").alias("end"))
        places = places.join(ends, (F.col("doc_id") == F.col("d")) & (F.col("pos") >= 0) & (F.col("pos") < F.col("end")), "left_semi")
    hit = places.groupBy(F.col("doc_id").alias("d")).agg(F.count("*").alias("n_hit"))
    items = found.select("doc_id", "phrase").distinct().join(own.select("phrase", F.explode("items").alias("item")), "phrase")
    items = items.groupBy(F.col("doc_id").alias("i")).agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    rows = index.where("term = 0").select("doc_id", F.col("pos").cast("long").alias("n_words"))
    rows = rows.join(hit, F.col("doc_id") == F.col("d"), "left").join(items, F.col("doc_id") == F.col("i"), "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(ids), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no phrase with the benchmark, with all their columns."""
    out = contamination(docs, benchmark, length).where("contaminated").select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(out, F.col("doc_id") == F.col("leaked_id"), "left_anti")
