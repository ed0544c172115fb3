"""Job counters, page coverage and durations.

Counters go by ``module_name`` or ``type`` and include jobs in any state; they
describe a different set of jobs than the runtimes, which go by ``job_impl``
and count finished jobs only. All counters come from one conditional aggregate
over one scan of ``jobs``; a single counter is a projection of it, which
Catalyst prunes down to that one aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import format_duration, job_duration
from pagetally.functions.pages import expand_page_ranges
from pagetally.functions.period import Period, at_midnight, day_of
from pagetally.operators.aggregates import count_rows
from pagetally.operators.filters import category_filter, category_predicate, period_filter, project_non_null
from pagetally.plans.calendar import day_calendar
from pagetally.sources.tables import Tables

COUNTER_COLUMNS = (
    "jobs_total", "docs_created", "docs_duplicated", "docs_exported", "docs_deleted",
    "kws_jobs", "la_jobs", "htr_jobs",
)


def counter_conditions(c: Categories = DEFAULT_CATEGORIES) -> dict[str, Column | None]:
    created, duplicated, exported, deleted = c.document_operations
    return {
        "jobs_total": None,
        "docs_created": category_predicate("type", created),
        "docs_duplicated": category_predicate("type", duplicated),
        "docs_exported": category_predicate("type", exported),
        "docs_deleted": category_predicate("type", deleted),
        "kws_jobs": category_predicate("module_name", c.kws_module),
        "la_jobs": category_predicate("module_name", c.la_modules),
        "htr_jobs": category_predicate("module_name", c.htr_module),
    }


def job_counters(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """One row: every job counter of the report for jobs started in ``p``."""
    return count_rows(period_filter(t.jobs, "started", p), counter_conditions(c))


def job_counter(t: Tables, p: Period, name: str, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    return job_counters(t, p, c).select(name)


def document_operation_jobs(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    ops = category_filter(period_filter(t.jobs, "started", p), "type", c.document_operations)
    return ops.select("job_id", "userid", "type", "started")


def htr_jobs_with_pages(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    htr = period_filter(t.jobs, "started", p).where(category_predicate("module_name", c.htr_module))
    return project_non_null(htr, ["job_id", "docid", "pages"], required=["pages"])


def htr_job_pages(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``job_id, docid, page`` for the pages each recognition job covered."""
    return expand_page_ranges(htr_jobs_with_pages(t, p, c))


def job_pages(t: Tables) -> DataFrame:
    """``job_id, docid, page`` for every job's range list, any state or time."""
    return expand_page_ranges(t.jobs.select("job_id", "docid", "pages"))


def job_durations(t: Tables) -> DataFrame:
    d = job_duration()
    return t.jobs.select("job_id", d.alias("duration_ms"), format_duration(d).alias("duration"))


def daily_job_counters(t: Tables, first: dt.date, last: dt.date, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``as_of`` plus every counter, for the daily period of each date in ``[first, last]``.

    Jobs are first counted per ``(day, exactly-midnight)`` bucket, so the fan
    out to report dates runs over at most two rows per day, not over jobs.
    A bucket of day ``b`` feeds report ``b + 1``, and report ``b`` too when at midnight.
    """
    lo = dt.datetime.combine(first - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(last, dt.time())
    started = F.col("started")
    jobs = t.jobs.where(started.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))
    conds = counter_conditions(c)
    buckets = jobs.groupBy(day_of(started).alias("day"), at_midnight(started).alias("m")).agg(
        *[(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(n) for n, cond in conds.items()]
    )
    fanned = buckets.select(
        F.explode(
            F.when(F.col("m"), F.array(F.col("day"), F.date_add("day", 1))).otherwise(F.array(F.date_add("day", 1)))
        ).alias("as_of"),
        *COUNTER_COLUMNS,
    ).groupBy("as_of").agg(*[F.sum(n).alias(n) for n in COUNTER_COLUMNS])
    return day_calendar(t.spark, first, last).join(fanned, "as_of", "left").select(
        "as_of", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in COUNTER_COLUMNS]
    )


_PERIOD = "started BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-17 00:00:00'"

_COUNTERS = """
CAST(count(*) AS BIGINT) AS jobs_total,
CAST(coalesce(count_if(type = 'Create Document'), 0) AS BIGINT) AS docs_created,
CAST(coalesce(count_if(type = 'Duplicate Document'), 0) AS BIGINT) AS docs_duplicated,
CAST(coalesce(count_if(type = 'Export Document'), 0) AS BIGINT) AS docs_exported,
CAST(coalesce(count_if(type = 'Delete Document'), 0) AS BIGINT) AS docs_deleted,
CAST(coalesce(count_if(module_name = 'KwsModule'), 0) AS BIGINT) AS kws_jobs,
CAST(coalesce(count_if(module_name IN ('NcsrLaModule', 'LaModule')), 0) AS BIGINT) AS la_jobs,
CAST(coalesce(count_if(module_name = 'CITlabHtrAppModule'), 0) AS BIGINT) AS htr_jobs
"""

JOB_COUNTERS_SQL = f"SELECT {_COUNTERS} FROM jobs WHERE {_PERIOD}"


def counter_sql(name: str) -> str:
    """DuckDB SQL of one counter of the weekly period, independent of the Spark plan."""
    return f"SELECT {name} FROM ({JOB_COUNTERS_SQL})"


DOCUMENT_OPERATION_JOBS_SQL = f"""
SELECT job_id, userid, type, started FROM jobs
WHERE {_PERIOD} AND type IN ('Create Document', 'Duplicate Document', 'Export Document', 'Delete Document')
"""
HTR_JOBS_WITH_PAGES_SQL = f"""
SELECT job_id, docid, pages FROM jobs
WHERE {_PERIOD} AND module_name = 'CITlabHtrAppModule' AND pages IS NOT NULL
"""
JOB_DURATIONS_SQL = """
SELECT job_id, endtime - starttime AS duration_ms,
       CASE WHEN endtime - starttime IS NOT NULL THEN printf('%02d:%02d:%02d',
            (endtime - starttime) // 3600000, ((endtime - starttime) // 60000) % 60,
            ((endtime - starttime) // 1000) % 60) END AS duration
FROM jobs
"""

# Pages of a range list, written independently with DuckDB's regex and series functions.
_EXPAND = r"""
SELECT DISTINCT job_id, docid, CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS page
FROM (
  SELECT job_id, docid,
         TRY_CAST(regexp_extract(tok, '^\s*(\d+)\s*(-\s*(\d+)\s*)?$', 1) AS BIGINT) AS lo,
         coalesce(TRY_CAST(nullif(regexp_extract(tok, '^\s*(\d+)\s*(-\s*(\d+)\s*)?$', 3), '') AS BIGINT),
                  TRY_CAST(regexp_extract(tok, '^\s*(\d+)\s*(-\s*(\d+)\s*)?$', 1) AS BIGINT)) AS hi
  FROM (SELECT job_id, docid, unnest(string_split(pages, ',')) AS tok FROM ({source}) WHERE pages IS NOT NULL)
  WHERE regexp_matches(tok, '^\s*(\d+)\s*(-\s*(\d+)\s*)?$')
)
WHERE lo >= 1 AND hi <= 100000 AND lo <= hi
"""

EXPAND_PAGE_RANGES_SQL = _EXPAND.format(source="SELECT job_id, docid, pages FROM jobs")
HTR_JOB_PAGES_SQL = _EXPAND.format(source=HTR_JOBS_WITH_PAGES_SQL)

DAILY_JOB_COUNTERS_SQL = """
SELECT CAST(d.as_of AS DATE) AS as_of,
  CAST(count(j.job_id) AS BIGINT) AS jobs_total,
  CAST(coalesce(count_if(j.type = 'Create Document'), 0) AS BIGINT) AS docs_created,
  CAST(coalesce(count_if(j.type = 'Duplicate Document'), 0) AS BIGINT) AS docs_duplicated,
  CAST(coalesce(count_if(j.type = 'Export Document'), 0) AS BIGINT) AS docs_exported,
  CAST(coalesce(count_if(j.type = 'Delete Document'), 0) AS BIGINT) AS docs_deleted,
  CAST(coalesce(count_if(j.module_name = 'KwsModule'), 0) AS BIGINT) AS kws_jobs,
  CAST(coalesce(count_if(j.module_name IN ('NcsrLaModule', 'LaModule')), 0) AS BIGINT) AS la_jobs,
  CAST(coalesce(count_if(j.module_name = 'CITlabHtrAppModule'), 0) AS BIGINT) AS htr_jobs
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS as_of) d
LEFT JOIN jobs j
  ON j.started BETWEEN CAST(d.as_of AS TIMESTAMP) - INTERVAL 1 DAY AND CAST(d.as_of AS TIMESTAMP)
GROUP BY d.as_of
"""
