"""Row filters. All are declarative predicates Catalyst pushes into the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import job_duration
from pagetally.functions.period import Period, in_period, midnight


def period_filter(df: DataFrame, ts: str, period: Period) -> DataFrame:
    """Rows with ``period.start <= ts <= period.as_of``, both midnights included."""
    return df.where(in_period(F.col(ts), period))


def since_filter(df: DataFrame, ts: str, start: dt.date) -> DataFrame:
    """Rows with ``ts`` at or after ``start`` midnight; no upper bound."""
    return df.where(F.col(ts) >= midnight(start))


def category_predicate(col: str, values: str | Iterable[str]) -> Column:
    """Exact, case-sensitive equality with one value or membership in several."""
    if isinstance(values, str):
        return F.col(col) == values
    vals = list(values)
    return F.col(col) == vals[0] if len(vals) == 1 else F.col(col).isin(vals)


def category_filter(df: DataFrame, col: str, values: str | Iterable[str]) -> DataFrame:
    return df.where(category_predicate(col, values))


def pattern_filter(df: DataFrame, col: str, substring: str) -> DataFrame:
    """Rows whose ``col`` contains ``substring`` with exactly that case."""
    return df.where(F.col(col).contains(substring))


def project_non_null(df: DataFrame, cols: Iterable[str], required: Iterable[str]) -> DataFrame:
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    out = df.select(*cols)
    return out if cond is None else out.where(cond)


def family_of(job_impl: Column, categories: Categories = DEFAULT_CATEGORIES) -> Column:
    """Runtime family name of a job implementation, null for other implementations."""
    expr = None
    for family, impls in categories.runtime_families.items():
        cond = job_impl.isin(list(impls)) if len(impls) > 1 else job_impl == impls[0]
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr


def finished_jobs(jobs: DataFrame, period: Period, categories: Categories = DEFAULT_CATEGORIES,
                  families: Iterable[str] | None = None) -> DataFrame:
    """Finished jobs of the runtime families started in ``period``.

    Returns ``job_id, userid, family, duration_ms, total_work``.
    """
    wanted = list(families) if families is not None else list(categories.runtime_families)
    impls = [i for f in wanted for i in categories.runtime_families[f]]
    return (
        jobs.where(
            (F.col("state") == categories.finished_state)
            & F.col("job_impl").isin(impls)
            & in_period(F.col("started"), period)
        )
        .select(
            "job_id",
            "userid",
            family_of(F.col("job_impl"), categories).alias("family"),
            job_duration().alias("duration_ms"),
            "total_work",
        )
    )
