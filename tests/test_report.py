"""The assembled report, its backfill, its runs and its table."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from pagetally import entrypoints as ep
from pagetally.functions.period import Period
from pagetally.plans import jobs, report, runtimes, uploads
from pagetally.plans.backfill import backfill_run, calendar_span
from pagetally.sources.sinks import read_reports, report_sink
from pagetally.sources.tables import read_tables

WEEK = Period(dt.date(2024, 3, 17), 7)
BOUNDED = ("new_users", "total_users", "activated_users", "total_models", "total_images", "total_mobile_images")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, data_root, request):
    return read_tables(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def weekly(t):
    return report.usage_report(t, WEEK).first().asDict()


def test_per_user_runtimes_add_up(t):
    per_user = runtimes.runtime_by_family_user(t, WEEK).groupBy("family").agg(F.sum("runtime_ms").alias("ms"))
    totals = {r.family: r.runtime_ms for r in runtimes.runtime_totals_by_family(t, WEEK).collect()}
    for r in per_user.collect():
        assert (r.ms or 0) == totals[r.family]


def test_distinct_uploads_never_exceed_rows(t):
    assert uploads.image_uploads(t, WEEK, True).first()[0] <= uploads.image_uploads(t, WEEK).first()[0]
    assert uploads.mobile_uploads(t, WEEK, True).first()[0] <= uploads.mobile_uploads(t, WEEK).first()[0]


def _bounded_totals(t, as_of: dt.date) -> dict:
    end = F.lit(as_of).cast("timestamp_ntz")
    u = t.users.where(F.col("created") <= end)
    imgs = t.images.where(F.col("created") <= end)
    from pagetally.operators.joins import known_placements, mobile_row_counts

    return {
        "total_users": u.count(),
        "activated_users": u.where("is_active").count(),
        "total_models": t.htr.where(F.col("created") <= end).count(),
        "total_images": known_placements(imgs, t.doc_pages, t.doc_md).count(),
        "total_mobile_images": mobile_row_counts(imgs, t.doc_pages, t.jobs, t.session_history).first()[0] or 0,
    }


def test_sink_replaces_only_written_periods(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "as_of date, days int, jobs_total bigint, save_actions bigint"
    d17, d24 = dt.date(2024, 3, 17), dt.date(2024, 3, 24)
    report_sink(spark.createDataFrame([(d17, 7, 5, 9)], schema), folder)
    report_sink(spark.createDataFrame([(d17, 1, 2, 3)], schema), folder)
    report_sink(spark.createDataFrame([(d17, 7, 5, 0)], schema), folder)
    report_sink(spark.createDataFrame([(d24, 7, 4, 4)], schema), folder)
    got = rows_of(read_reports(spark, folder), "as_of", "days", "jobs_total", "save_actions")
    assert got == sorted([(d17, 1, 2, 3), (d17, 7, 5, 0), (d24, 7, 4, 4)], key=repr)


def test_all_leaderboards_is_the_seven_boards(spark, sf01):
    df = ep.all_leaderboards(spark, sf01)
    counts = {"uploaders": ep.top_uploaders, "mobile_uploaders": ep.top_mobile_uploaders, "savers": ep.top_savers}
    expected = [(b, *r, None) for b, board in counts.items() for r in board(spark, sf01).collect()]
    families = {"htr": ep.htr_runtime_by_user, "ocr": ep.ocr_runtime_by_user, "la": ep.la_runtime_by_user,
                "training": ep.training_runtime_by_user}
    for family, board in families.items():
        expected += [(family, r["rank"], r.userid, r.runtime_ms, r.pages) for r in board(spark, sf01).collect()]
    assert len({b for b, *_ in expected}) == 7
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)
