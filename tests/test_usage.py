"""Sessions, visits, journeys, waits and the usage cube on hand-built rows and against plain loops."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest

from conftest import rows_of, tables, ts
from pagetally import entrypoints as ep
from pagetally.plans.cube import DIMENSIONS, usage_cube
from pagetally.plans.journeys import document_journeys
from pagetally.plans.sessions import action_clients, user_visits
from pagetally.plans.waits import queue_waits, store_wait_summaries
from pagetally.sources.tables import read_tables

DAY = dt.datetime(2024, 3, 1)


def action(action_id, user, time, type_id=1):
    return (action_id, user, None, type_id, time, None, None)


def client_of(user, time, sessions):
    """The session of one action, by trying all."""
    fits = []
    for number, owner, login, logout, agent in sessions:
        later = min((s[2] for s in sessions if s[1] == owner and s[2] > login), default=dt.datetime.max)
        if owner == user and None not in (user, time) and login <= time and (time < later if logout is None else time <= logout):
            fits.append((login, number, agent))
    return max(fits)[1:] if fits else (None, None)


def test_actions_match_sessions_as_a_search_of_all_does(spark):
    rng = random.Random(4)
    at = lambda: DAY + dt.timedelta(minutes=10 * rng.randrange(700))  # few moments, so that many are equal
    sessions = []
    for i in range(300):
        login = at()
        sessions.append((i, rng.choice([1, 1, 1, 2, 3]), login, rng.choice([None, login, at(), login + dt.timedelta(minutes=50 * rng.randrange(60))]), rng.choice([None, "", "app"])))
    actions = [action(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([at(), at(), at(), at(), None])) for i in range(600)]
    t = tables(spark, session_history=sessions, actions=actions + actions[::7])
    want = sorted(((a[0], *client_of(a[1], a[4], sessions)) for a in actions), key=repr)
    assert rows_of(action_clients(t.actions, t.session_history), "action_id", "session_history_id", "useragent") == want


def test_long_session_counts_again_after_a_short_one(spark):
    sessions = [(1, 7, ts("2024-03-01 08:00"), ts("2024-03-01 18:00"), "long"), (2, 7, ts("2024-03-01 09:00"), ts("2024-03-01 09:30"), "short")]
    t = tables(spark, session_history=sessions, actions=[action(i, 7, ts(f"2024-03-01 {h}")) for i, h in enumerate(["07:59", "08:00", "09:30", "09:31", "18:00", "18:01"])])
    assert rows_of(action_clients(t.actions, t.session_history), "action_id", "session_history_id") == [(0, None), (1, 1), (2, 2), (3, 1), (4, 1), (5, None)]


def test_visits_equal_a_loop(spark):
    rng = random.Random(8)
    actions = [action(i, rng.choice([1, 1, 2, None]), rng.choice([None, *[DAY + dt.timedelta(minutes=rng.randrange(6000))] * 9]), rng.choice([1, 2, None])) for i in range(900)]
    want, last = [], {}
    for _, user, _, kind, time, _, _ in sorted((a for a in actions if a[1] and a[4]), key=lambda a: (a[1], a[4])):
        if user not in last or time - last[user][2] > dt.timedelta(minutes=30):
            last[user] = [user, time, time, 0, 0]
            want.append(last[user])
        last[user][2:] = [time, last[user][3] + 1, last[user][4] + (kind == 1)]
    t = tables(spark, actions=actions + actions[::5])
    assert rows_of(user_visits(t.actions)) == sorted(map(tuple, want), key=repr)


def test_small_partitions_stay_apart(spark):
    # Merged by their compressed size they'd take far more memory than a task has.
    t = tables(spark, actions=[action(i, i % 50, DAY + dt.timedelta(minutes=7 * i)) for i in range(500)])
    want = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert user_visits(t.actions).rdd.getNumPartitions() == want
    assert action_clients(t.actions, t.session_history).rdd.getNumPartitions() == want


def job(job_id, docid, started, module="M", kind="Other", state="FINISHED", session=None, created=None, start=None, end=None):
    return (job_id, docid, "u", session, kind, module, "Impl", state, created or started or DAY, started, start, end, None, None, None)


def test_journeys_wait_for_their_turn(spark):
    at = lambda h: DAY + dt.timedelta(hours=h)
    htr, export = {"module": "CITlabHtrAppModule"}, {"kind": "Export Document"}
    jobs = [
        job(1, 1, at(0), "LaModule"), job(2, 1, at(3), "NcsrLaModule"), job(3, 1, at(2), **htr), job(4, 1, at(5), **htr), job(5, 1, at(4), **export), job(6, 1, at(5), **export), job(7, 1, at(9), "LaModule"),
        job(8, 2, at(2), **htr), job(9, 2, at(3), **export), job(10, 3, at(2), "LaModule", state="FAILED"), job(11, None, at(2), "LaModule"), job(12, 4, None, "LaModule"), job(13, 5, at(1), "LaModule"),
    ]
    t = tables(spark, jobs=jobs, doc_md=[(i, "t", "u", 1, at(1), 1) for i in range(1, 6)])
    none = (None, None, None)
    assert rows_of(document_journeys(t.doc_md, t.jobs)) == [(1, at(1), at(3), at(5), at(5)), *[(i, at(1), *none) for i in (2, 3, 4)], (5, at(1), at(1), None, None)]


def test_cube_tells_null_values_from_subtotals(spark):
    jobs = [job(1, 1, ts("2024-03-04 00:00"), session=1, start=0, end=10), job(2, 1, ts("2024-03-10 23:59"), session=2, start=10, end=5), job(3, 1, None, session=9), job(4, 1, None, session=3)]
    sessions = [(1, 1, DAY, None, "an Android app"), (2, 1, DAY, None, ""), (3, 1, DAY, None, None)]
    t = tables(spark, jobs=jobs, session_history=sessions)
    rows = usage_cube(t.jobs, t.session_history).collect()
    by = lambda name, *columns: sorted(((*(r[c] for c in columns), r["jobs"], r["runtime_ms"]) for r in rows if r["grouped_by"] == name), key=repr)
    assert by("") == [(4, 5)]
    assert by("week", "week") == [(None, 2, 0), (dt.date(2024, 3, 4), 2, 5)]
    assert by("mobile", "mobile") == [(False, 1, -5), (None, 2, 0), (True, 1, 10)]
    assert len({r["grouped_by"] for r in rows}) == 2 ** len(DIMENSIONS)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_waits_stay_within_the_stated_rank_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    waits = {}
    for r in read_tables(spark, source).jobs.where("started is not null").select("created", "started", "module_name").collect():
        waits.setdefault(r["module_name"], []).append((r["created"], (r["started"] - r["created"]) // dt.timedelta(milliseconds=1)))
    found = ep.queue_wait_run(spark, source).collect()
    spans = {(r["span_start"], r["span_end"]) for r in found}
    assert len(spans) == 3
    assert len(found) == sum(any(s <= c < e for c, _ in own) for s, e in spans for own in waits.values())
    for r in found:
        own = sorted(w for c, w in waits[r["module_name"]] if r["span_start"] <= c < r["span_end"])
        assert r["jobs"] == len(own)
        for value, rank in ((r["median_ms"], 0.5), (r["p95_ms"], 0.95)):
            assert bisect.bisect_left(own, value - 1) <= (rank + 0.01) * len(own) and bisect.bisect_right(own, value + 1) >= (rank - 0.01) * len(own)


def test_wait_summaries_replace_their_days(spark, tmp_path):
    first = tables(spark, jobs=[job(1, 1, DAY + dt.timedelta(seconds=2), created=DAY), job(2, 1, DAY + dt.timedelta(days=1), created=DAY + dt.timedelta(days=1, seconds=3))])
    second = tables(spark, jobs=[job(1, 1, DAY + dt.timedelta(seconds=4), created=DAY), job(3, 1, None, created=DAY)])
    for t in (first, second, second):
        store_wait_summaries(t.jobs, f"{tmp_path}/waits")
    span = [(DAY, DAY + dt.timedelta(days=1)), (DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)), (DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=4))]
    assert rows_of(queue_waits(spark, f"{tmp_path}/waits", span), "jobs", "median_ms", "p95_ms") == [(1, -3000, -3000), (1, 4000, 4000)]
