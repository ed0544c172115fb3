"""Jobs of ``(spark, source_dir)`` that apply each operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm import alignment, decontamination, importance, licenses, mixing, quality_rules, ranked_search, repeats, simhash, token_files, warc
from pagetally.llm import personal_data as personal
from pagetally.sources.sinks import fresh_folder

#: Marks the end of a document in token files.
END_ID = 2


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan_licenses(_read(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(_read(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives, identical payloads once, and read the archives back."""
    path = fresh_folder(spark, "archives")
    warc.write_archives(_read(spark, source_dir, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).drop("payload")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal.personal_data(_read(spark, source_dir, "documents"))


def importance_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality selection over all documents, towards those labelled good."""
    return importance.importance_sample(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"))


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark phrases in all documents."""
    return decontamination.contamination(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mixing.mix(_read(spark, source_dir, "documents"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules over all documents, with cutoffs proven on the labels."""
    return quality_rules.apply_rules(_read(spark, source_dir, "documents"), _read(spark, source_dir, "labels"))


def token_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(_read(spark, source_dir, "documents"), path, _byte_bpe(), END_ID)
    return token_files.token_file_summary(spark, path)


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranked_search.ranked_search(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"), k=50)


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in all documents."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.alignment_summary(_read(spark, source_dir, "documents"), _byte_bpe(), pieces)


def unrepeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of all documents without passages of earlier ones, as digests."""
    kept = repeats.drop_repeats(_read(spark, source_dir, "documents"), min_words=13)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"), "repeats")
