"""Distinct-count estimates stay within 5% of the exact counts they stand for."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import duck
from pagetally import entrypoints as ep
from pagetally.functions.period import Period
from pagetally.plans.activity import approx_unique_logins
from pagetally.plans.uploads import approx_distinct_uploaded_images
from pagetally.schema import SOURCE_SCHEMAS
from pagetally.sources.tables import Tables

TOLERANCE = 0.05

EXACT_IMAGES_PER_UPLOADER = """
SELECT d.uploader, count(DISTINCT i.image_id) AS images
FROM images i JOIN doc_pages dp ON dp.image_id = i.image_id JOIN doc_md d ON d.docid = dp.docid
GROUP BY d.uploader
"""

EXACT_LOGINS_TO_MARCH_31 = """
SELECT count(DISTINCT user_id) FROM actions
WHERE type_id = 2 AND time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""


def close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= TOLERANCE * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_images_per_uploader_estimates(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = dict(duck(source).execute(EXACT_IMAGES_PER_UPLOADER).fetchall())
    got = {r.uploader: r.images_estimate for r in ep.approx_distinct_uploaded_images(spark, source).collect()}
    assert set(got) == set(exact)
    bad = {u: (got[u], exact[u]) for u in exact if not close(got[u], exact[u])}
    assert not bad


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_login_estimate(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    exact = duck(source).execute(EXACT_LOGINS_TO_MARCH_31).fetchone()[0]
    got = ep.approx_unique_logins(spark, source).first().unique_logins_estimate
    assert close(got, exact), (got, exact)


def test_small_uploaders_are_estimated_within_tolerance(spark):
    """Thousands of made-up uploaders with 5 to 19 images each."""

    def table(name: str, rows, **columns):
        return rows.select(*[
            F.expr(columns.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields
        ])

    pages = spark.range(3000 * 20).where("id % 20 < 5 + (id div 20) % 15")
    t = Tables.from_frames(
        spark,
        images=table("images", pages, image_id="id"),
        doc_pages=table("doc_pages", pages, image_id="id", docid="id div 20"),
        doc_md=table("doc_md", spark.range(3000), docid="id", uploader="id"),
    )
    got = approx_distinct_uploaded_images(t).collect()
    assert len(got) == 3000
    assert all(close(r.images_estimate, 5 + int(r.uploader) % 15) for r in got)


def test_no_logins_give_an_estimate_of_zero(spark):
    assert approx_unique_logins(Tables.from_frames(spark), Period(dt.date(2024, 3, 31), 30)).first()[0] == 0
