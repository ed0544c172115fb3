"""The corpus pipeline: from raw documents to token files.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with
the same columns; the last returns where each document lies in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagetally.llm.decontamination import drop_contaminated
from pagetally.llm.importance import keep_quality
from pagetally.llm.mixing import mixed_documents
from pagetally.llm.simhash import drop_near_duplicates
from pagetally.llm.token_files import token_file_summary, write_token_files
from pagetally.sources.sinks import fresh_folder, stored


def select_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that importance resampling towards the labelled good ones keeps."""
    return keep_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token files to a new folder in the shared one and read them back."""
    path = fresh_folder(spark, "corpus")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_file_summary(spark, path)


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again before the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
