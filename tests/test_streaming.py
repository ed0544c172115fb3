"""Streaming jobs: restart from the checkpoint, and equality with the batch definitions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, tables
from pagetally.plans.activity import daily_activity
from pagetally.sources.tables import read_tables, table_path
from pagetally.streaming.activity import (
    activity_rollup,
    daily_activity_stream,
    daily_activity_stream_job,
    read_daily_activity,
    streamed_activity_rollup_job,
)
from pagetally.streaming.jobs import job_state_stream, job_states, read_job_states, store_job_states
from pagetally.streaming.stalled import read_stalled_jobs, stalled_job_stream, stalled_jobs
from pagetally.streaming.uploads import (
    daily_upload_stream,
    daily_upload_stream_job,
    daily_uploads,
    read_closed_days,
    read_daily_uploads,
)


def _split(spark, df, key: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``key`` order, as an appending producer would."""
    df.repartitionByRange(parts, key).sortWithinPartitions(key).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _feed(files: list[str], inbox: str) -> None:
    """Drop files into the source folder one after another."""
    for f in files:
        dest = os.path.join(inbox, os.path.basename(f))
        stamp = 1_700_000_000 + 60 * len(os.listdir(inbox))
        shutil.copy(f, dest)
        os.utime(dest, (stamp, stamp))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_stream_resumes_without_loss_or_double_count(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/days", f"{work}/checkpoint"
    os.makedirs(inbox)
    actions = read_tables(spark, source).actions
    files = _split(spark, actions, "action_id", 6, f"{work}/parts")

    _feed(files[:3], inbox)
    daily_activity_stream(spark, inbox, out, ckpt, files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(out).count()
    _feed(files[3:], inbox)
    daily_activity_stream(spark, inbox, out, ckpt, files_per_trigger=1).awaitTermination()

    closed = spark.read.parquet(out)
    assert closed.count() > first > 0
    keys = closed.select("day", "user_id", "user_name")
    assert keys.count() == keys.distinct().count()
    final = read_daily_activity(spark, out, actions)
    assert rows_of(final) == rows_of(daily_activity(actions).select(*final.columns))


def test_rollup_matches_half_open_week(spark, sf01):
    actions = read_tables(spark, sf01).actions
    got = activity_rollup(daily_activity(actions), dt.date(2024, 3, 10), dt.date(2024, 3, 16)).first()
    week = actions.where(
        (F.col("time") >= F.lit("2024-03-10 00:00:00").cast("timestamp_ntz"))
        & (F.col("time") < F.lit("2024-03-17 00:00:00").cast("timestamp_ntz"))
    )
    logins = week.where("type_id = 2").select("user_id").where("user_id IS NOT NULL").distinct().count()
    saves = week.where("type_id = 1").count()
    assert (got.unique_logins, got.save_actions) == (logins, saves)
    counts = {r.user_name: r["count"] for r in week.where("type_id = 1").groupBy("user_name").count().collect()}
    assert [e["rank"] for e in got.top_savers] == [1, 2, 3, 4, 5, 6]
    assert [e["value"] for e in got.top_savers] == sorted(counts.values(), reverse=True)[:6]
    assert all(counts[e["user"]] == e["value"] for e in got.top_savers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_stream_equals_batch(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/days", f"{work}/checkpoint"
    os.makedirs(inbox)
    t = read_tables(spark, source)
    # Every file has images of all days, so the later files are full of images of closed days.
    spark.read.parquet(table_path(source, "images")).repartition(4, "image_id").write.parquet(f"{work}/parts")
    files = sorted(glob.glob(f"{work}/parts/part-*.parquet"))
    _feed(files[:2], inbox)
    daily_upload_stream(spark, inbox, t, out, ckpt, files_per_trigger=1).awaitTermination()
    closed = rows_of(read_closed_days(spark, out))
    _feed(files[2:], inbox)
    daily_upload_stream(spark, inbox, t, out, ckpt, files_per_trigger=1).awaitTermination()
    final = read_daily_uploads(spark, out)
    expected = rows_of(daily_uploads(t).select(*final.columns))
    assert rows_of(final) == expected
    assert closed and not set(closed) <= set(expected)  # late images did change closed days


def test_upload_stream_in_order_closes_days_once(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/days", f"{work}/checkpoint"
    os.makedirs(inbox)
    t = read_tables(spark, sf01)
    _feed(_split(spark, t.images, "created", 3, f"{work}/parts"), inbox)
    daily_upload_stream(spark, inbox, t, out, ckpt, files_per_trigger=1).awaitTermination()
    expected = daily_uploads(t).select("day", "uploader", "placements", "images")
    last = expected.agg(F.max("day")).first()[0]
    assert rows_of(read_closed_days(spark, out)) == rows_of(expected.where(F.col("day") <= last - dt.timedelta(4)))


def test_stream_jobs_equal_batch(spark, sf001):
    t = read_tables(spark, sf001)
    for _ in range(2):  # the second run finds no new input and returns the same rows
        got = daily_activity_stream_job(spark, sf001)
        assert rows_of(got) == rows_of(daily_activity(t.actions).select(*got.columns))
        got = daily_upload_stream_job(spark, sf001)
        assert rows_of(got) == rows_of(daily_uploads(t).select(*got.columns))
    rolled = streamed_activity_rollup_job(spark, sf001).first()
    assert rolled == activity_rollup(daily_activity(t.actions), dt.date(2024, 3, 10), dt.date(2024, 3, 16)).first()


def test_stream_days_do_not_depend_on_session_time_zone(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/days", f"{work}/checkpoint"
    os.makedirs(inbox)
    actions = read_tables(spark, sf001).actions
    _feed(_split(spark, actions, "action_id", 2, f"{work}/parts"), inbox)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        daily_activity_stream(spark, inbox, out, ckpt, files_per_trigger=1).awaitTermination()
        final = read_daily_activity(spark, out, actions)
        assert rows_of(final) == rows_of(daily_activity(actions).select(*final.columns))
        assert spark.read.parquet(out).count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_job_states_take_late_entries_and_resume(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/jobs", f"{work}/checkpoint"
    os.makedirs(inbox)
    history = read_tables(spark, sf01).jobs_history
    # Parts in hash order, so that old entries arrive after younger ones of the same job.
    files = _split(spark, history.withColumn("part", F.xxhash64("entry_id")), "part", 4, f"{work}/parts")

    def run(some):
        _feed(some, inbox)
        job_state_stream(spark, inbox, out, ckpt, files_per_trigger=1).awaitTermination()

    run(files[:2])
    first = store_job_states(spark, out).count()
    run(files[2:3])
    run(files[3:])
    want = job_states(history)
    columns = ("job_id", "state", "endtime", "valid_from", "entries", "runs")
    assert rows_of(read_job_states(spark, out), *columns) == rows_of(want, *columns)
    stored = store_job_states(spark, out)
    assert rows_of(stored) == rows_of(want, *columns) == rows_of(store_job_states(spark, out))
    assert 0 < first < stored.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stalled_jobs_take_late_entries_and_resume(spark, data_root, folder):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/watched", f"{work}/checkpoint"
    os.makedirs(inbox)
    history = read_tables(spark, f"{data_root}/{folder}").jobs_history
    files = _split(spark, history.withColumn("part", F.xxhash64("entry_id")), "part", 4, f"{work}/parts")
    for at in range(4):
        _feed(files[at : at + 1], inbox)
        stalled_job_stream(spark, inbox, out, ckpt, files_per_trigger=1).awaitTermination()
        arrived = spark.read.schema(history.schema).parquet(inbox)
        assert rows_of(read_stalled_jobs(spark, out)) == rows_of(stalled_jobs(arrived))
    assert len(os.listdir(out)) <= 6  # two versions, markers and their checksums


def test_alert_is_raised_while_running_and_withdrawn(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/watched", f"{work}/checkpoint"
    os.makedirs(inbox)
    at = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    seen = []
    for entries in (
        [(1, 10, "RUNNING", at(0)), (2, 11, "RUNNING", at(1))],
        [(3, 12, "CREATED", at(25))],  # over a day after the first job's start, exactly one after the second's
        [(4, 12, "RUNNING", at(26)), (5, 12, "RUNNING", at(27))],
        [(6, 10, "FINISHED", at(3)), (7, 11, "FINISHED", at(30))],  # the first one ended long ago
        [(8, 12, "FAILED", at(49)), (9, 12, "RUNNING", at(50)), (10, 13, None, at(80))],
    ):
        rows = [(i, job, state, None, time) for i, job, state, time in entries]
        name = f"{work}/{len(seen)}"
        tables(spark, jobs_history=rows).jobs_history.coalesce(1).write.parquet(name)
        _feed(glob.glob(f"{name}/part-*.parquet"), inbox)
        stalled_job_stream(spark, inbox, out, ckpt).awaitTermination()
        seen.append(rows_of(read_stalled_jobs(spark, out)))
    assert seen == [[], [(10, at(0), None)], [(10, at(0), None), (11, at(1), None)], [(11, at(1), at(30))], [(11, at(1), at(30)), (12, at(50), None)]]
