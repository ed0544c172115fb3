"""Aggregations. Each is one ``agg`` so Spark plans a partial (map-side) and a
final aggregate; a hot key is combined on every executor before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, conditions: Mapping[str, Column | None]) -> DataFrame:
    """One row of counts, one column per named condition (``None`` counts all rows).

    A global aggregate returns a row of zeros on empty input.
    """
    cols = [
        (F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
        for name, cond in conditions.items()
    ]
    return df.agg(*cols)


def count_values(df: DataFrame, col: str, keys: Iterable[str] = (), name: str = "n") -> DataFrame:
    """Non-null count of ``col``, global or per ``keys``."""
    keys = list(keys)
    agg = F.count(col).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def count_unique(df: DataFrame, col: str, keys: Iterable[str] = (), name: str = "n") -> DataFrame:
    """Exact distinct count of non-null ``col``, global or per ``keys``."""
    keys = list(keys)
    agg = F.count_distinct(col).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def sum_measures(df: DataFrame, measures: Mapping[str, Column], keys: Iterable[str] = ()) -> DataFrame:
    """Several sums (or any aggregate columns), global or per ``keys``."""
    keys = list(keys)
    aggs = [c.alias(n) for n, c in measures.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
