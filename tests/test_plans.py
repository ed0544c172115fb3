"""Physical plan shape: pushed filters, pruned columns, no Python, no nested loops."""

from __future__ import annotations

import datetime as dt

import pytest

from pagetally import entrypoints as ep
from pagetally.plans.backfill import calendar_span


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf01):
    plan = plan_of(ep.jobs_total(spark, sf01))
    assert "PushedFilters: [IsNotNull(started), GreaterThanOrEqual(started" in plan
    assert "ReadSchema: struct<started:timestamp_ntz>" in plan


def test_counter_projection_prunes_other_counters(spark, sf01):
    plan = ep.htr_jobs(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "Create Document" not in plan and "CITlabHtrAppModule" in plan


@pytest.mark.parametrize("name", [
    "usage_report", "top_mobile_uploaders", "mobile_uploads", "expand_page_ranges", "runtime_leaderboards",
    "daily_unique_logins", "daily_job_counters", "all_leaderboards",
])
def test_no_python_and_no_nested_loops(spark, sf01, name):
    plan = plan_of(getattr(ep, name)(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_mobile_counts_never_expand_pages_by_jobs(spark, sf01):
    plan = plan_of(ep.total_mobile_images(spark, sf01))
    assert "page_id" not in plan
    assert "ReadSchema: struct<docid:bigint,image_id:bigint>" in plan


def test_report_shares_the_android_job_count(spark, sf01):
    df = ep.usage_report(spark, sf01)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "jobs.parquet" in line]
    android = [line for line in scans if "ReadSchema: struct<docid:bigint,session_history_id:bigint>" in line]
    assert len(android) == 1
    assert len(scans) == 4


def test_report_scans_actions_and_joins_placements_once(spark, sf01):
    df = ep.usage_report(spark, sf01)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    scans = lambda table: [line for line in final.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]
    assert len(scans("actions")) == 1
    assert len(scans("doc_md")) == 1
