"""Lineage operators against brute-force pair expansion on small random tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import tables
from pagetally.operators.joins import mobile_images, mobile_images_per_owner, mobile_row_counts

DAY = dt.datetime(2024, 1, 5, 12)
ANDROID, DESKTOP = 1, 2


def _brute(pages, jobs):
    mobile_jobs = [(docid, owner) for docid, owner, sess in jobs if sess == ANDROID and docid is not None]
    rows = [(img, owner) for _, docid_p, img in pages for docid_j, owner in mobile_jobs if docid_p == docid_j]
    per_owner = defaultdict(set)
    for img, owner in rows:
        per_owner[owner].add(img)
    return len(rows), {img for img, _ in rows}, {o: len(s) for o, s in per_owner.items()}


_pages = st.lists(st.tuples(st.integers(1, 5), st.integers(1, 12)), min_size=0, max_size=25)
_jobs = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.sampled_from(["a", "b", "c", None]),
              st.sampled_from([ANDROID, DESKTOP, None])),
    min_size=0, max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(_pages, _jobs)
def test_mobile_operators_match_pair_expansion(spark, page_rows, job_rows):
    pages = [(i, docid, img) for i, (docid, img) in enumerate(page_rows)]
    t = tables(
        spark,
        images=[(i, "k", "f", 1, 1, 1, DAY) for i in range(1, 13)],
        doc_pages=[(pid, docid, 1, img, "s") for pid, docid, img in pages],
        session_history=[(ANDROID, 1, DAY, None, "ScanApp (Android 12)"), (DESKTOP, 1, DAY, None, "DeskClient")],
        jobs=[(i, d, u, s, "t", "m", "j", "FINISHED", DAY, DAY, 0, 1, 1, None, None)
              for i, (d, u, s) in enumerate(job_rows)],
    )
    n_rows, images, per_owner = _brute(pages, job_rows)
    got_rows = mobile_row_counts(t.images, t.doc_pages, t.jobs, t.session_history).first()[0] or 0
    got_images = {r.image_id for r in mobile_images(t.images, t.doc_pages, t.jobs, t.session_history).collect()}
    got_owner = {r.userid: r.images for r in
                 mobile_images_per_owner(t.images, t.doc_pages, t.jobs, t.session_history).collect()}
    assert got_rows == n_rows
    assert got_images == images
    assert got_owner == per_owner


def test_owner_counts_stay_exact_when_signatures_collide(spark, monkeypatch):
    import pagetally.operators.joins as joins

    # A constant hash makes every document set of equal size, minimum and maximum collide.
    monkeypatch.setattr(joins.F, "xxhash64", lambda *cols: joins.F.lit(7).cast("long"))
    pages = [(0, 1, 1), (1, 2, 1), (2, 4, 1), (3, 1, 2), (4, 3, 2), (5, 4, 2), (6, 2, 3)]
    job_rows = [(1, "a", ANDROID), (2, "b", ANDROID), (3, "c", ANDROID), (4, "a", ANDROID)]
    t = tables(
        spark,
        images=[(i, "k", "f", 1, 1, 1, DAY) for i in range(1, 4)],
        doc_pages=[(pid, docid, 1, img, "s") for pid, docid, img in pages],
        session_history=[(ANDROID, 1, DAY, None, "ScanApp (Android 12)")],
        jobs=[(i, d, u, s, "t", "m", "j", "FINISHED", DAY, DAY, 0, 1, 1, None, None)
              for i, (d, u, s) in enumerate(job_rows)],
    )
    _, _, per_owner = _brute(pages, job_rows)
    got = {r.userid: r.images for r in
           mobile_images_per_owner(t.images, t.doc_pages, t.jobs, t.session_history).collect()}
    assert got == per_owner == {"a": 2, "b": 2, "c": 1}
