"""Staging of the raw source tables as typed tables.

Each table is conformed to its declared schema and validated in full before
anything is written: a missing column fails at plan time, and every value is
read as its declared type (ANSI casts) by the validation aggregate, so an
unreadable value fails the job while the staging folder is still untouched.
Then one table per source is written with empty strings stored as null, the
way the platform's database stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.schema import SOURCE_SCHEMAS
from pagetally.sources.tables import table_path, table_scan


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace ``''`` by null in every string column; other values stay byte for byte."""
    strings = set(_string_columns(df))
    return df.select(*[
        F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings else F.col(c) for c in df.columns
    ])


def validation(df: DataFrame, table: str) -> DataFrame:
    """One row ``table_name, rows, empty_strings, values``; reads every value as its type.

    ``values`` counts the non-null values. It must be part of what the caller
    collects: a count that is dropped is never computed, nor are its casts.
    """
    empties = [F.count_if(F.col(c) == "") for c in _string_columns(df)]
    empty_total = sum(empties[1:], empties[0]) if empties else F.lit(0)
    values = [F.count(F.col(c)) for c in df.columns]
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        empty_total.cast("long").alias("empty_strings"),
        sum(values[1:], values[0]).alias("values"),
    )


def stage_sources(spark: SparkSession, source_dir: str, staging_dir: str,
                  tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> DataFrame:
    """Validate, then write ``<staging_dir>/<table>.parquet`` for each table.

    Returns the validation summary as a DataFrame of one row per table.
    """
    frames = {t: table_scan(spark, table_path(source_dir, t), SOURCE_SCHEMAS[t], t) for t in tables}
    checks = None
    for t, df in frames.items():
        v = validation(df, t)
        checks = v if checks is None else checks.unionByName(v)
    summary = checks.collect()  # nine rows of counts; the full validation pass
    for t, df in frames.items():
        empty_as_null(df).write.mode("overwrite").parquet(table_path(staging_dir, t))
    return spark.createDataFrame(
        [(r.table_name, r.rows, r.empty_strings) for r in summary],
        "table_name string, rows bigint, empty_strings bigint",
    )
