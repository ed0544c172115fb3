"""Job entry points: one function of ``(spark, source_dir)`` per report query.

Each reads the exported tables under ``source_dir`` and returns a lazy
DataFrame. Period-bound jobs default to the schedule of the exported
activity span (2024-01-01 to 2024-03-31): the weekly report of Sunday
2024-03-17, the daily report of that day, the monthly report of 2024-03-01,
and the first quarter for backfills. Use the metric functions in
:mod:`pagetally.plans` directly for other periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pagetally.functions.period import Period
from pagetally.plans import accounts, activity, backfill, cube, jobs, journeys, load, models, past, report, runs, runtimes, sessions, storage, uploads, users, waits
from pagetally.plans.calendar import report_calendar
from pagetally.sources.sinks import fresh_folder, warehouse_folder
from pagetally.sources.staging import stage_sources
from pagetally.sources.tables import read_tables

WEEK = Period(dt.date(2024, 3, 17), 7)
DAY = Period(dt.date(2024, 3, 17), 1)
MONTH = Period(dt.date(2024, 3, 1), 30)
QUARTER = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
LAST_30_DAYS = Period(dt.date(2024, 3, 31), 30)


# --- job counters ---------------------------------------------------------

def jobs_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "jobs_total")


def docs_created(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "docs_created")


def docs_duplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "docs_duplicated")


def docs_exported(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "docs_exported")


def docs_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "docs_deleted")


def kws_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "kws_jobs")


def la_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "la_jobs")


def htr_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counter(read_tables(spark, source_dir), WEEK, "htr_jobs")


def job_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_counters(read_tables(spark, source_dir), WEEK)


def daily_job_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.daily_job_counters(read_tables(spark, source_dir), *QUARTER)


def document_operation_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.document_operation_jobs(read_tables(spark, source_dir), WEEK)


def htr_jobs_with_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.htr_jobs_with_pages(read_tables(spark, source_dir), WEEK)


def htr_job_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.htr_job_pages(read_tables(spark, source_dir), WEEK)


def expand_page_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_pages(read_tables(spark, source_dir))


def job_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.job_durations(read_tables(spark, source_dir))


# --- runtimes -------------------------------------------------------------

def finished_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.finished_jobs(read_tables(spark, source_dir), WEEK)


def runtime_by_family_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_by_family_user(read_tables(spark, source_dir), WEEK)


def runtime_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_leaderboards(read_tables(spark, source_dir), WEEK)


def runtime_totals_by_family(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_totals_by_family(read_tables(spark, source_dir), WEEK)


def htr_runtime_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_by_user(read_tables(spark, source_dir), WEEK, "htr")


def ocr_runtime_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_by_user(read_tables(spark, source_dir), WEEK, "ocr")


def la_runtime_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_by_user(read_tables(spark, source_dir), WEEK, "la")


def training_runtime_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_by_user(read_tables(spark, source_dir), WEEK, "training")


def htr_runtime_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_total(read_tables(spark, source_dir), WEEK, "htr")


def ocr_runtime_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_total(read_tables(spark, source_dir), WEEK, "ocr")


def la_runtime_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_total(read_tables(spark, source_dir), WEEK, "la")


def training_runtime_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return runtimes.runtime_total(read_tables(spark, source_dir), WEEK, "training")


# --- uploads --------------------------------------------------------------

def upload_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.upload_lineage(read_tables(spark, source_dir))


def mobile_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.mobile_lineage(read_tables(spark, source_dir))


def image_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.image_uploads(read_tables(spark, source_dir), WEEK)


def distinct_image_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.image_uploads(read_tables(spark, source_dir), WEEK, distinct=True)


def top_uploaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.top_uploaders(read_tables(spark, source_dir), WEEK)


def mobile_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.mobile_uploads(read_tables(spark, source_dir), WEEK)


def distinct_mobile_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.mobile_uploads(read_tables(spark, source_dir), WEEK, distinct=True)


def top_mobile_uploaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.top_mobile_uploaders(read_tables(spark, source_dir), WEEK)


def total_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.total_images(read_tables(spark, source_dir))


def total_distinct_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.total_images(read_tables(spark, source_dir), distinct=True)


def total_mobile_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.total_mobile_images(read_tables(spark, source_dir))


def total_distinct_mobile_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.total_mobile_images(read_tables(spark, source_dir), distinct=True)


def approx_distinct_uploaded_images(spark: SparkSession, source_dir: str) -> DataFrame:
    return uploads.approx_distinct_uploaded_images(read_tables(spark, source_dir))


# --- users, activity, models ----------------------------------------------

def new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.new_users(read_tables(spark, source_dir), WEEK)


def total_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.total_users(read_tables(spark, source_dir))


def activated_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.activated_users(read_tables(spark, source_dir))


def since_filter_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.since_filter_users(read_tables(spark, source_dir), WEEK)


def period_filter_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.period_filter_actions(read_tables(spark, source_dir), WEEK)


def unique_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.unique_logins(read_tables(spark, source_dir), WEEK)


def save_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.save_actions(read_tables(spark, source_dir), WEEK)


def top_savers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.top_savers(read_tables(spark, source_dir), WEEK)


def daily_activity_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_activity_by_user(read_tables(spark, source_dir))


def daily_unique_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_unique_logins(read_tables(spark, source_dir), *QUARTER)


def approx_unique_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_unique_logins(read_tables(spark, source_dir), LAST_30_DAYS)


def models_created(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.models_created(read_tables(spark, source_dir), WEEK)


def total_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.total_models(read_tables(spark, source_dir))


def android_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.android_sessions(read_tables(spark, source_dir))


# --- the report -----------------------------------------------------------

def usage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.usage_report(read_tables(spark, source_dir), WEEK)


def all_leaderboards(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.all_leaderboards(read_tables(spark, source_dir), WEEK)


def daily_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.report_run(spark, source_dir, DAY.as_of, DAY.days, warehouse_folder(spark))


def weekly_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.report_run(spark, source_dir, WEEK.as_of, WEEK.days, warehouse_folder(spark))


def monthly_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.report_run(spark, source_dir, MONTH.as_of, MONTH.days, warehouse_folder(spark))


def report_backfill_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill.backfill_run(spark, source_dir, *QUARTER, warehouse_folder(spark))


def source_staging_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the nine source tables under the warehouse folder ``staging``."""
    return stage_sources(spark, source_dir, f"{warehouse_folder(spark)}/staging")


# --- history and capacity ---------------------------------------------------

def past_report_reconstruction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly report of 2024-03-01 from what was known when it was mailed."""
    return past.past_report(read_tables(spark, source_dir), MONTH)


def runtime_restatement_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runtimes as mailed and as known now, for all scheduled reports of the quarter."""
    return past.runtime_restatement(read_tables(spark, source_dir), report_calendar(spark, *QUARTER), backfill.calendar_span(*QUARTER))


def account_usage_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.account_usage_run(read_tables(spark, source_dir), MONTH, warehouse_folder(spark))


def worker_load_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.worker_load(read_tables(spark, source_dir).jobs, *QUARTER)


def new_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts of the 13 weeks from Monday, 2024-01-01."""
    return users.new_user_retention(read_tables(spark, source_dir), QUARTER[0], 13)


# --- how people and documents use the platform ------------------------------

def action_client_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every action with the client session it was made in."""
    t = read_tables(spark, source_dir)
    return sessions.action_clients(t.actions, t.session_history)


def user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.user_visits(read_tables(spark, source_dir).actions)


def document_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir)
    return journeys.document_journeys(t.doc_md, t.jobs)


def usage_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir)
    return cube.usage_cube(t.jobs, t.session_history)


def queue_wait_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waits in the working hours of a day, in a week and in the quarter."""
    path = fresh_folder(spark, "queue-waits")
    waits.store_wait_summaries(read_tables(spark, source_dir).jobs, path)
    at = dt.datetime
    return waits.queue_waits(spark, path, [(at(2024, 3, 13, 8), at(2024, 3, 13, 18)), (at(2024, 3, 11), at(2024, 3, 18)), (at(2024, 1, 1), at(2024, 4, 1))])


def storage_usage_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.storage_usage_run(read_tables(spark, source_dir), warehouse_folder(spark))
