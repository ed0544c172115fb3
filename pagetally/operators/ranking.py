"""Leaderboards.

Ranking uses ``row_number`` over a window filtered to ``rank <= k``; Spark
plans that as a per-partition ``WindowGroupLimit`` before the exchange, so
only ``k`` rows per partition and group travel, never the whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, partition_by: Iterable[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per partition in ``order``, numbered 1..k without gaps."""
    parts = list(partition_by)
    w = Window.partitionBy(*parts).orderBy(*order) if parts else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def by_count(measure: str, key: str) -> list[Column]:
    """Count leaderboards: most first, ties by key in code-point order, null key last."""
    return [F.col(measure).desc(), F.col(key).asc_nulls_last()]


def by_runtime(measure: str, key: str) -> list[Column]:
    """Runtime leaderboards: null sums first, then longest; ties by key, null key last."""
    return [F.col(measure).desc_nulls_first(), F.col(key).asc_nulls_last()]


def top_k_per_group(df: DataFrame, groups: Iterable[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", keep: Column | None = None) -> DataFrame:
    """The same ranking within each group, first ``k`` rows per group.

    ``k`` is a literal so Spark keeps only ``k`` rows per group in every map
    partition before the shuffle; a group's rows never meet in one task.
    ``keep`` optionally shortens some groups further (e.g. a per-family length).
    """
    w = Window.partitionBy(*list(groups)).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    if keep is not None:
        ranked = ranked.where(keep)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
