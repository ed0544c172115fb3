"""What reports said when they were mailed.

Jobs change state and get their end times corrected after a report is mailed,
accounts are activated later, and documents are deleted. The history tables date
these changes, so a past report can be computed again from what was known then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import job_duration, null_as_zero
from pagetally.functions.period import DAILY, MONTHLY, WEEKLY, Period
from pagetally.operators.filters import family_of
from pagetally.plans.backfill import BUCKET, period_buckets, with_bucket, within
from pagetally.plans.report import render_report, usage_report
from pagetally.sources.tables import Tables

#: Hour of ``as_of`` at which the report of each length is mailed.
MAILED_HOUR = {DAILY: 0, WEEKLY: 2, MONTHLY: 1}


def mailed_at(p: Period) -> dt.datetime:
    return dt.datetime.combine(p.as_of, dt.time(MAILED_HOUR[p.days]))


def tables_at(t: Tables, moment: dt.datetime) -> Tables:
    """The source tables as they stood at ``moment``.

    A document deleted by then has left ``doc_md``, but its pages are still there.
    """
    then = F.lit(moment.isoformat(" ")).cast("timestamp_ntz")
    activated = t.activations.where(F.col("activated") <= then).select(F.col("user_id").alias("active_id"))
    users = t.users.where(F.col("created") <= then).join(activated, F.col("user_id") == F.col("active_id"), "left")

    last = F.max_by(F.struct("state", "endtime"), F.struct("valid_from", "entry_id"))
    states = t.jobs_history.where(F.col("valid_from") <= then).groupBy("job_id").agg(last.alias("then"))
    jobs = t.jobs.drop("state", "endtime").join(states, "job_id").select("*", "then.*")

    deleted = t.doc_deletions.join(t.doc_md, "docid", "left_anti").withColumns(
        {"title": F.lit(None).cast("string"), "nr_of_pages": F.lit(None).cast("int")}
    )
    documents = t.doc_md.withColumn("deleted", F.lit(None).cast("timestamp_ntz")).unionByName(deleted)
    documents = documents.where(F.col("uploaded") <= then)
    return Tables.from_frames(
        t.spark,
        users=users.withColumn("is_active", F.col("active_id").isNotNull()),
        session_history=t.session_history.where(F.col("login") <= then),
        doc_md=documents.where(F.col("deleted").isNull() | (F.col("deleted") > then)),
        images=t.images.where(F.col("created") <= then),
        doc_pages=t.doc_pages.join(documents, "docid", "left_semi"),
        jobs=jobs,
        actions=t.actions,
        htr=t.htr.where(F.col("created") <= then),
        recipients=t.recipients,
    )


def past_report(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """The report row of a period with ``subject`` and ``body``, as it was mailed."""
    return render_report(usage_report(tables_at(t, mailed_at(p)), p, c))


def runtime_restatement(t: Tables, periods: DataFrame, span: Period | None = None,
                        c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """Finished jobs and their runtime per period and family, as mailed and as known now.

    One row for each of ``periods(as_of, days)`` and each family. A history entry
    holds until the job's next one, so one pass over the history serves all mailing
    moments. ``span``, when given, must contain every period; it narrows the scan.
    """
    following = F.lead("valid_from").over(Window.partitionBy("job_id").orderBy("valid_from", "entry_id"))
    ends = t.jobs_history.select("job_id", "state", "endtime", F.col("valid_from").alias("since"), following.alias("until"))
    ends = ends.where(F.col("state") == c.finished_state).groupBy("job_id").agg(
        F.collect_list(F.struct(F.lit(True).alias("mailed"), "endtime", "since", "until")).alias("past")
    )
    never = F.lit(None).cast("timestamp_ntz")
    now = F.array(F.struct(F.lit(False).alias("mailed"), "endtime", never.alias("since"), never.alias("until")))
    jobs = within(t.jobs, "started", span).withColumn("family", family_of(F.col("job_impl"), c)).where("family is not null")
    views = F.concat(F.coalesce("past", F.slice(now, 1, 0)), F.when(F.col("state") == c.finished_state, now).otherwise(F.slice(now, 1, 0)))
    known = with_bucket(jobs, "started").join(ends, "job_id", "left").select(*BUCKET, "family", "starttime", F.inline(views))

    reports = period_buckets(periods).withColumn("sent", _mailed_at(F.col("as_of"), F.col("days")))
    in_force = ~F.col("mailed") | ((F.col("since") <= F.col("sent")) & (F.col("until").isNull() | (F.col("until") > F.col("sent"))))
    sums = known.join(reports, list(BUCKET)).where(in_force).groupBy("as_of", "days", "family").agg(
        F.count_if("mailed").alias("mailed_jobs"), F.sum(F.when(F.col("mailed"), job_duration())).alias("mailed_runtime_ms"),
        F.count_if(~F.col("mailed")).alias("current_jobs"), F.sum(F.when(~F.col("mailed"), job_duration())).alias("current_runtime_ms"),
    )
    families = F.explode(F.array(*[F.lit(f) for f in c.runtime_families])).alias("family")
    measures = ("mailed_jobs", "mailed_runtime_ms", "current_jobs", "current_runtime_ms")
    return periods.select("as_of", "days", families).join(sums, ["as_of", "days", "family"], "left").select(
        "as_of", "days", "family", *[null_as_zero(m).alias(m) for m in measures]
    )


def _mailed_at(as_of: Column, days: Column) -> Column:
    hour = F.create_map(*[F.lit(x) for pair in MAILED_HOUR.items() for x in pair])[days]
    return as_of.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)


RUNTIME_RESTATEMENT_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) r(d)
), periods AS (
  SELECT as_of, 1 AS days, as_of + INTERVAL 0 HOUR AS sent FROM days
  UNION ALL SELECT as_of, 7, as_of + INTERVAL 2 HOUR FROM days WHERE dayofweek(as_of) = 0
  UNION ALL SELECT as_of, 30, as_of + INTERVAL 1 HOUR FROM days WHERE day(as_of) = 1
), own AS (
  SELECT *, CASE WHEN job_impl = 'CITlabHtrJob' THEN 'htr' WHEN job_impl = 'FinereaderOcrJob' THEN 'ocr'
    WHEN job_impl = 'CITlabAdvancedLaJobMultiThread' THEN 'la'
    WHEN job_impl IN ('CITlabHtrTrainingJob', 'CITlabHtrPlusTrainingJob') THEN 'training' END AS family
  FROM jobs
), covered AS (
  SELECT p.as_of, p.days, p.sent, j.* FROM periods p JOIN own j
  ON j.started BETWEEN p.as_of - to_days(p.days) AND CAST(p.as_of AS TIMESTAMP) WHERE family IS NOT NULL
), known AS (
  SELECT c.as_of, c.days, c.family, c.starttime, c.state, c.endtime, h.state AS old_state, h.endtime AS old_endtime
  FROM covered c LEFT JOIN jobs_history h ON h.job_id = c.job_id AND h.valid_from <= c.sent
  QUALIFY row_number() OVER (PARTITION BY c.as_of, c.days, c.job_id ORDER BY h.valid_from DESC NULLS LAST, h.entry_id DESC) = 1
)
SELECT p.as_of, p.days, f.family,
  count(*) FILTER (old_state = 'FINISHED') AS mailed_jobs,
  CAST(coalesce(sum(old_endtime - starttime) FILTER (old_state = 'FINISHED'), 0) AS BIGINT) AS mailed_runtime_ms,
  count(*) FILTER (state = 'FINISHED') AS current_jobs,
  CAST(coalesce(sum(endtime - starttime) FILTER (state = 'FINISHED'), 0) AS BIGINT) AS current_runtime_ms
FROM periods p CROSS JOIN (VALUES ('htr'), ('ocr'), ('la'), ('training')) f(family)
LEFT JOIN known k ON k.as_of = p.as_of AND k.days = p.days AND k.family = f.family
GROUP BY p.as_of, p.days, f.family
"""
