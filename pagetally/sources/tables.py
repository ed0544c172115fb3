"""Typed scans of the exported source tables.

A source directory holds one Parquet dataset per table, named ``<table>.parquet``.
Every scan projects and casts to the declared schema, so downstream plans see
stable types whatever physical integer widths the export used, and Catalyst can
still prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.schema import HISTORY_SCHEMAS, SOURCE_SCHEMAS

SCHEMAS = SOURCE_SCHEMAS | HISTORY_SCHEMAS


class MissingColumnError(ValueError):
    """A source table lacks a column of its declared schema."""


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` to ``schema``: declared columns only, in order, cast to type.

    Raises :class:`MissingColumnError` when a declared column is absent. Casts
    run under the session's ANSI setting, so an unreadable value fails the job.
    """
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing declared column(s) {missing}")
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(c if by_name[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_scan(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Read one exported table from Parquet and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, table)


@dataclass
class Tables:
    """The source tables of a report and their history, read lazily from one directory.

    Tests and callers with other sources build it from DataFrames with
    :meth:`from_frames`; every metric takes a ``Tables`` and a period.
    """

    spark: SparkSession
    source_dir: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, {k: conform(v, SCHEMAS[k], k) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            schema = SCHEMAS[name]
            if self.source_dir is None:
                self.frames[name] = self.spark.createDataFrame([], schema)
            else:
                self.frames[name] = table_scan(
                    self.spark, table_path(self.source_dir, name), schema, name
                )
        return self.frames[name]

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def session_history(self) -> DataFrame:
        return self.table("session_history")

    @property
    def doc_md(self) -> DataFrame:
        return self.table("doc_md")

    @property
    def images(self) -> DataFrame:
        return self.table("images")

    @property
    def doc_pages(self) -> DataFrame:
        return self.table("doc_pages")

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def actions(self) -> DataFrame:
        return self.table("actions")

    @property
    def htr(self) -> DataFrame:
        return self.table("htr")

    @property
    def recipients(self) -> DataFrame:
        return self.table("recipients")

    @property
    def jobs_history(self) -> DataFrame:
        return self.table("jobs_history")

    @property
    def activations(self) -> DataFrame:
        return self.table("activations")

    @property
    def doc_deletions(self) -> DataFrame:
        return self.table("doc_deletions")


def read_tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)
