"""Hand-built tables for the report's boundary rules; expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of, tables, ts
from pagetally.functions.period import Period
from pagetally.plans import activity, jobs, report, runtimes, uploads

P = Period(dt.date(2024, 1, 8), 7)
IN = ts("2024-01-05 12:00:00")


def action(i, user_id, user_name, type_id, time):
    return (i, user_id, user_name, type_id, time, None, "desktop")


def job(i, *, docid=None, userid="a", session=None, type="Other", module="OtherModule", impl="OtherJob",
        state="FINISHED", started=IN, start=0, end=0, work=None, pages=None):
    return (i, docid, userid, session, type, module, impl, state, started, started, start, end, work, pages, None)


def image(i, created=IN):
    return (i, f"k{i}", f"f{i}.jpg", 10, 10, 100, created)


def page(i, docid, image_id):
    return (i, docid, 1, image_id, "NEW")


def doc(docid, uploader):
    return (docid, "t", uploader, 1, IN, 1)


def session(i, agent):
    return (i, 1, IN, None, agent)


def test_closed_bounds(spark):
    times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-01-07 23:59:59",
             "2024-01-08 00:00:00", "2024-01-08 00:00:01"]
    t = tables(spark, actions=[action(i, 1, "a", 1, ts(x)) for i, x in enumerate(times)])
    assert activity.save_actions(t, P).first().save_actions == 3


def test_distinct_logins_ignore_nulls_and_saves(spark):
    t = tables(spark, actions=[
        action(1, 1, "a", 2, IN), action(2, 1, "a", 2, IN), action(3, 2, "b", 2, IN),
        action(4, None, None, 2, IN), action(5, 3, "c", 1, IN),
    ])
    assert activity.unique_logins(t, P).first().unique_logins == 2


def test_shared_image_counts_placements_and_distinct(spark):
    t = tables(spark, images=[image(1), image(2)], doc_pages=[page(1, 10, 1), page(2, 11, 1)],
               doc_md=[doc(10, "a"), doc(11, "a")])
    assert uploads.image_uploads(t, P).first().image_uploads == 2
    assert uploads.image_uploads(t, P, distinct=True).first().image_uploads == 1
    assert rows_of(uploads.top_uploaders(t, P)) == [(1, "a", 1)]


def test_mobile_fan_out(spark):
    t = tables(
        spark,
        images=[image(1)], doc_pages=[page(1, 10, 1)],
        session_history=[session(1, "ScanApp/2.4 (Android 9)"), session(2, "android-http/2.6")],
        jobs=[job(1, docid=10, userid="a", session=1), job(2, docid=10, userid="a", session=1),
              job(3, docid=10, userid="b", session=1), job(4, docid=10, userid="c", session=2),
              job(5, docid=10, userid="d", session=None)],
    )
    assert uploads.mobile_uploads(t, P).first().mobile_uploads == 3
    assert uploads.mobile_uploads(t, P, distinct=True).first().mobile_uploads == 1
    assert rows_of(uploads.top_mobile_uploaders(t, P)) == [(1, "a", 1), (2, "b", 1)]


def test_ties_and_length(spark):
    t = tables(spark, actions=[action(i, i, n, 1, IN) for i, n in enumerate("gfedcba")])
    got = rows_of(activity.top_savers(t, P))
    assert got == [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (5, "e", 1), (6, "f", 1)]


def test_null_runtime_ranks_first(spark):
    t = tables(spark, jobs=[
        job(1, userid="a", impl="CITlabHtrJob", start=5, end=None, work=4),
        job(2, userid="b", impl="CITlabHtrJob", start=0, end=1000, work=1),
    ])
    assert rows_of(runtimes.runtime_by_user(t, P, "htr")) == [
        (1, "a", 0, "00:00:00", 4), (2, "b", 1000, "00:00:01", 1),
    ]
    assert rows_of(runtimes.runtime_total(t, P, "htr")) == [(1000, "00:00:01", 5)]


def test_short_leaderboard(spark):
    t = tables(spark, jobs=[job(1, userid="a", impl="FinereaderOcrJob", end=10),
                            job(2, userid="b", impl="FinereaderOcrJob", end=20)])
    assert runtimes.runtime_by_user(t, P, "ocr").count() == 2


def test_counters_are_independent(spark):
    t = tables(spark, jobs=[job(1, type="Export Document")], actions=[action(1, 1, "a", 2, IN)])
    c = jobs.job_counters(t, P).first()
    assert (c.jobs_total, c.docs_exported, c.htr_jobs) == (1, 1, 0)
    assert activity.unique_logins(t, P).first().unique_logins == 1


def test_large_training_runtime(spark):
    t = tables(spark, jobs=[job(1, userid="a", impl="CITlabHtrTrainingJob", start=0, end=2147483648)])
    assert rows_of(runtimes.runtime_by_user(t, P, "training"), "runtime") == [("596:31:23",)]


def test_count_versus_runtime(spark):
    t = tables(spark, jobs=[job(1, module="CITlabHtrAppModule", impl="CITlabHtrJob", state="FAILED", end=50)])
    assert jobs.job_counters(t, P).first().htr_jobs == 1
    assert runtimes.runtime_total(t, P, "htr").first().runtime_ms == 0


def test_empty_tables_give_zero_report(spark):
    r = report.usage_report(tables(spark), P).first().asDict()
    assert all(r[c] == 0 for c in report.SCALAR_COLUMNS)
    assert all(r[c] == [] for c in (*report.COUNT_BOARDS, *report.RUNTIME_BOARDS.values()))
    assert (r["as_of"], r["days"]) == (P.as_of, P.days)


@pytest.mark.parametrize("days", [1, 7, 30])
def test_backfill_row_on_empty_tables(spark, days):
    from pagetally.plans.backfill import report_backfill

    periods = spark.createDataFrame([(P.as_of, days)], "as_of date, days int")
    r = report_backfill(tables(spark), periods).first().asDict()
    assert all(r[c] == 0 for c in report.SCALAR_COLUMNS)


def test_categories_can_be_overridden(spark):
    from pagetally.config import Categories
    from pagetally.operators.joins import android_jobs

    c = Categories(htr_module="NewHtrModule", mobile_agent_marker="iOS")
    t = tables(spark, jobs=[job(1, module="NewHtrModule"), job(2, module="CITlabHtrAppModule", session=1)],
               session_history=[session(1, "ScanApp (iOS 17)")])
    assert jobs.job_counters(t, P, c).first().htr_jobs == 1
    assert android_jobs(t.jobs, t.session_history, c.mobile_agent_marker).count() == 1


def test_outbox_has_one_row_per_report_and_recipients_row(spark):
    rendered = spark.createDataFrame(
        [(dt.date(2024, 1, 8), 7, "Weekly report from 2024-01-08", "w"),
         (dt.date(2024, 1, 8), 1, "Daily report from 2024-01-08", "d")],
        "as_of date, days int, subject string, body string",
    )
    # Made-up addresses: one padded, one repeated, one missing.
    recipients = spark.createDataFrame([(" a@x.org\t",), ("a@x.org",), (None,)], "recipient string")
    out = report.report_outbox(rendered, recipients)
    assert out.columns == ["recipient", "as_of", "days", "subject", "body"]
    got = sorted(((r.recipient or ""), r.days, r.body) for r in out.collect())
    assert got == sorted((who, d, b) for who in ("a@x.org", "a@x.org", "") for d, b in ((7, "w"), (1, "d")))
    assert report.report_outbox(rendered.limit(0), recipients).count() == 0
