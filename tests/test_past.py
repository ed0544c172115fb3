"""Reports as they were mailed: what was known then counts, whatever came later."""

from __future__ import annotations

import datetime as dt

from conftest import duck, rows_of, tables, ts
from pagetally import entrypoints as ep
from pagetally.functions.period import Period
from pagetally.plans.accounts import unmatched_usage
from pagetally.plans.load import worker_load
from pagetally.plans.past import past_report, tables_at
from pagetally.sources.tables import read_tables

MONTH = Period(dt.date(2024, 3, 1), 30)
IN, AFTER = ts("2024-02-10 10:00:00"), ts("2024-03-05 10:00:00")


def _job(job_id, state, endtime, docid=1, user="a", started=IN, module="M", starttime=1000):
    return (job_id, docid, user, 1, "Create Document", module, "CITlabHtrJob", state, started, started, starttime, endtime, 5, None, None)


def _history(spark):
    image = lambda i, created: (i, "k", "f", 1, 1, 1, created)
    return tables(
        spark,
        users=[(1, "a", None, None, None, IN, True), (2, "b", None, None, None, IN, True), (3, "c", None, None, None, AFTER, True)],
        activations=[(1, IN), (2, AFTER), (3, AFTER)],
        jobs=[_job(1, "FINISHED", 9000), _job(2, "FINISHED", 5000), _job(3, "FAILED", 2000), _job(4, "FINISHED", 2000)],
        jobs_history=[
            (1, 1, "FINISHED", 3000, IN), (9, 1, "FINISHED", 9000, AFTER), (2, 2, "RUNNING", None, IN), (3, 2, "FINISHED", 5000, AFTER),
            (5, 3, "FINISHED", 2000, IN), (4, 3, "RUNNING", None, IN), (6, 3, "FAILED", 2000, AFTER), (7, 4, "FINISHED", 2000, AFTER),
        ],
        doc_md=[(1, "t", "a", 1, IN, 1), (4, "t", "a", 1, AFTER, 1)],
        doc_deletions=[(2, "b", 2, IN, AFTER), (3, "b", 2, IN, ts("2024-02-20 00:00:00")), (1, "b", 2, IN, AFTER)],
        images=[image(1, IN), image(2, IN), image(3, IN), image(4, IN), image(5, AFTER)],
        doc_pages=[(i, i, 1, i, None) for i in (1, 2, 3, 4)] + [(5, 1, 2, 5, None)],
    )


def test_report_tells_what_was_known_when_it_was_mailed(spark):
    row = past_report(_history(spark), MONTH).first()
    assert (row.total_users, row.activated_users, row.new_users) == (2, 1, 1)
    assert (row.jobs_total, row.htr_runtime_ms, row.htr_pages) == (3, 2000 + 1000, 10)
    assert row.total_images == 2  # document 3 had been deleted, document 4 wasn't there yet
    assert [(e.user, e.value) for e in row.top_uploaders] == [("a", 1), ("b", 1)]
    assert row.subject == "Monthly report from 2024-03-01"


def test_pages_outlive_deleted_documents(spark):
    then = tables_at(_history(spark), ts("2024-03-01 01:00:00"))
    assert rows_of(then.doc_pages, "docid") == [(1,), (1,), (2,), (3,)]
    assert rows_of(then.doc_md, "docid") == [(1,), (2,)]


def test_past_report_on_tables_with_nulls_and_repeats(spark, data_root):
    source = f"{data_root}/odd"
    row = ep.past_report_reconstruction(spark, source).first()
    users, active = duck(source).sql(
        "SELECT count(*), count(a.user_id) FROM users u LEFT JOIN activations a ON a.user_id = u.user_id "
        "AND activated <= TIMESTAMP '2024-03-01 01:00:00' WHERE created <= TIMESTAMP '2024-03-01 01:00:00'"
    ).fetchall()[0]
    assert (row.total_users, row.activated_users) == (users, active)


def test_load_counts_touching_jobs_apart_and_cuts_at_the_ends(spark):
    day = dt.date(2024, 1, 1)
    zero = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hour = 3_600_000
    spans = [(-hour, hour), (hour, 2 * hour), (hour + 5, hour + 10), (23 * hour, 99 * hour), (7, 7), (9, 8)]
    t = tables(spark, jobs=[_job(i, "FAILED", zero + e, starttime=zero + s) for i, (s, e) in enumerate(spans)])
    at = lambda h: dt.datetime(2024, 1, 1, h)
    assert rows_of(worker_load(t.jobs, day, day)) == [(at(0), "M", 1, hour, 1), (at(1), "M", 2, hour + 5, 2), (at(23), "M", 1, hour, 1)]
    assert worker_load(tables(spark).jobs, day, day).count() == 0


def test_unmatched_usage_lists_every_row_without_account(spark, sf01):
    t = read_tables(spark, sf01)
    rows = {r["kind"]: r["count"] for r in unmatched_usage(t, MONTH).groupBy("kind").count().collect()}
    set_aside = ep.account_usage_run(spark, sf01).where("user_id is null").first()
    assert rows.get("job", 0) == set_aside.jobs
    assert rows.get("action", 0) == set_aside.logins + set_aside.saves
