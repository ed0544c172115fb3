"""Parallel reads from the platform's relational database.

``jdbc_scan`` splits a table into ``num_partitions`` slices by ranges of a
numeric key, so each executor opens its own connection and reads one slice.
Bounds default to the key's minimum and maximum, fetched by one pushed-down
aggregate query. The slices partition the key space completely (Spark's first
and last slices are open-ended), so every row is read exactly once, whatever
the bounds. Database numeric types are cast to the declared schema.

Partitioned reads are separate transactions, not one snapshot: stage the tables
(see :mod:`pagetally.sources.staging`) when a report needs a consistent view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagetally.schema import SOURCE_SCHEMAS
from pagetally.sources.tables import conform


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    """``min(key), max(key)`` computed inside the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    lo, hi = row[0], row[1]
    return (int(lo or 0), int(hi or 0))


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str = "job_id", num_partitions: int = 8,
              properties: dict[str, str] | None = None, schema: T.StructType | None = None,
              bounds: tuple[int, int] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices by ranges of ``key``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, props)
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=max(hi, lo + 1),
        numPartitions=num_partitions, properties=props,
    )
    # Databases report column names in their own case; match the declared names.
    declared = schema if schema is not None else SOURCE_SCHEMAS.get(table.lower())
    if declared is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    renamed = df.select(*[df[lower[f.name.lower()]].alias(f.name) for f in declared.fields if f.name.lower() in lower])
    return conform(renamed, declared, table)
