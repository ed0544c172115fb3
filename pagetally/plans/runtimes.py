"""Runtime metrics of finished jobs, per family and user.

A job's whole runtime goes to the period it started in. A job without both
times adds no runtime but its pages still count; negative durations are summed
as they are. Every runtime view derives from one aggregate,
``runtime_by_family_user``: totals are sums over its users and leaderboards
rank its rows, so the per-user totals always add up to the family total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import format_duration, null_as_zero
from pagetally.functions.period import Period
from pagetally.operators.aggregates import sum_measures
from pagetally.operators.filters import finished_jobs as _finished_jobs
from pagetally.operators.ranking import by_runtime, top_k, top_k_per_group
from pagetally.sources.tables import Tables


def finished_jobs(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    return _finished_jobs(t.jobs, p, c)


def runtime_by_family_user(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES,
                           families: list[str] | None = None) -> DataFrame:
    """``family, userid, jobs, runtime_ms, pages``; null sums stay null here."""
    return (
        _finished_jobs(t.jobs, p, c, families)
        .groupBy("family", "userid")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.sum("duration_ms").alias("runtime_ms"),
            F.sum("total_work").alias("pages"),
        )
    )


def _leader_columns(user_alias: str = "userid") -> list:
    return [
        "rank",
        F.col("userid").alias(user_alias),
        null_as_zero("runtime_ms").alias("runtime_ms"),
        format_duration(null_as_zero("runtime_ms")).alias("runtime"),
        null_as_zero("pages").alias("pages"),
    ]


def runtime_by_user(t: Tables, p: Period, family: str, k: int | None = None,
                    c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``rank, userid, runtime_ms, runtime, pages``: the family's leaderboard.

    Ranked before null sums are read as 0, so users with no timed job come first.
    """
    k = c.runtime_top[family] if k is None else k
    per_user = runtime_by_family_user(t, p, c, [family])
    return top_k(per_user, by_runtime("runtime_ms", "userid"), k).select(*_leader_columns())


def runtime_leaderboards(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``family, rank, userid, runtime_ms, runtime, pages`` for all four families."""
    per_user = runtime_by_family_user(t, p, c)
    ranked = top_k_per_group(per_user, ["family"], by_runtime("runtime_ms", "userid"),
                             max(c.runtime_top.values()), keep=family_length_ok(c))
    return ranked.select("family", *_leader_columns())


def family_length_ok(c: Categories = DEFAULT_CATEGORIES, rank_col: str = "rank") -> Column:
    """True for ranks within their family's leaderboard length."""
    limit = None
    for fam, k in c.runtime_top.items():
        limit = F.when(F.col("family") == fam, k) if limit is None else limit.when(F.col("family") == fam, k)
    return F.col(rank_col) <= limit


def runtime_total(t: Tables, p: Period, family: str, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``runtime_ms, runtime, pages`` over all users; no job gives 0, 00:00:00, 0."""
    jobs = _finished_jobs(t.jobs, p, c, [family])
    totals = sum_measures(jobs, {"ms": F.sum("duration_ms"), "pg": F.sum("total_work")})
    return totals.select(
        null_as_zero("ms").alias("runtime_ms"),
        format_duration(null_as_zero("ms")).alias("runtime"),
        null_as_zero("pg").alias("pages"),
    )


def runtime_totals_by_family(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``family, runtime_ms, runtime, pages``: exactly one row per family."""
    fams = t.spark.createDataFrame([(f,) for f in c.runtime_families], "family string")
    sums = (
        _finished_jobs(t.jobs, p, c)
        .groupBy("family")
        .agg(F.sum("duration_ms").alias("ms"), F.sum("total_work").alias("pg"))
    )
    return fams.join(sums, "family", "left").select(
        "family",
        null_as_zero("ms").alias("runtime_ms"),
        format_duration(null_as_zero("ms")).alias("runtime"),
        null_as_zero("pg").alias("pages"),
    )


_PERIOD = "started BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-17 00:00:00'"
_FAMILY = """CASE WHEN job_impl = 'CITlabHtrJob' THEN 'htr'
  WHEN job_impl = 'FinereaderOcrJob' THEN 'ocr'
  WHEN job_impl = 'CITlabAdvancedLaJobMultiThread' THEN 'la'
  WHEN job_impl IN ('CITlabHtrTrainingJob', 'CITlabHtrPlusTrainingJob') THEN 'training' END"""
_CLOCK = """printf('%02d:%02d:%02d', {m} // 3600000, ({m} // 60000) % 60, ({m} // 1000) % 60)"""

FINISHED_JOBS_SQL = f"""
SELECT job_id, userid, {_FAMILY} AS family, endtime - starttime AS duration_ms, total_work
FROM jobs WHERE state = 'FINISHED' AND {_PERIOD} AND ({_FAMILY}) IS NOT NULL
"""
RUNTIME_BY_FAMILY_USER_SQL = f"""
SELECT family, userid, CAST(count(*) AS BIGINT) AS jobs,
       CAST(sum(duration_ms) AS BIGINT) AS runtime_ms, CAST(sum(total_work) AS BIGINT) AS pages
FROM ({FINISHED_JOBS_SQL}) GROUP BY family, userid
"""
RUNTIME_LEADERBOARDS_SQL = f"""
SELECT family, rank, userid, coalesce(runtime_ms, 0) AS runtime_ms,
       {_CLOCK.format(m='coalesce(runtime_ms, 0)')} AS runtime, coalesce(pages, 0) AS pages
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY family
               ORDER BY runtime_ms DESC NULLS FIRST, userid ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({RUNTIME_BY_FAMILY_USER_SQL})
)
WHERE rank <= CASE WHEN family = 'training' THEN 6 ELSE 5 END
"""
RUNTIME_TOTALS_BY_FAMILY_SQL = f"""
SELECT f.family, CAST(coalesce(s.ms, 0) AS BIGINT) AS runtime_ms,
       {_CLOCK.format(m='CAST(coalesce(s.ms, 0) AS BIGINT)')} AS runtime,
       CAST(coalesce(s.pg, 0) AS BIGINT) AS pages
FROM (VALUES ('htr'), ('ocr'), ('la'), ('training')) f(family)
LEFT JOIN (SELECT family, sum(duration_ms) AS ms, sum(total_work) AS pg
           FROM ({FINISHED_JOBS_SQL}) GROUP BY family) s USING (family)
"""


def runtime_by_user_sql(family: str) -> str:
    """DuckDB SQL of one family's leaderboard in the weekly period."""
    return f"SELECT rank, userid, runtime_ms, runtime, pages FROM ({RUNTIME_LEADERBOARDS_SQL}) WHERE family = '{family}'"


def runtime_total_sql(family: str) -> str:
    return f"SELECT runtime_ms, runtime, pages FROM ({RUNTIME_TOTALS_BY_FAMILY_SQL}) WHERE family = '{family}'"
