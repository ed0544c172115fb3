"""Upload metrics: image placements, mobile uploads and uploader leaderboards.

Totals count join rows (placements, or placement x Android job pairs), while
leaderboards count distinct images, so they deliberately do not add up: the
report has always counted uploads that way. ``distinct`` variants count images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.config import MOBILE_UPLOADERS_TOP, UPLOADERS_TOP
from pagetally.functions.durations import null_as_zero
from pagetally.functions.period import Period, in_period
from pagetally.operators.filters import period_filter
from pagetally.operators.joins import (
    known_placements,
    mobile_images,
    mobile_images_per_owner,
    mobile_lineage as _mobile_lineage,
    mobile_row_counts,
    mobile_row_sums,
    upload_lineage as _upload_lineage,
)
from pagetally.operators.ranking import by_count, top_k
from pagetally.sources.tables import Tables


def _images(t: Tables, p: Period | None) -> DataFrame:
    return t.images if p is None else period_filter(t.images, "created", p)


def upload_lineage(t: Tables) -> DataFrame:
    return _upload_lineage(t.images, t.doc_pages, t.doc_md)


def mobile_lineage(t: Tables) -> DataFrame:
    return _mobile_lineage(t.images, t.doc_pages, t.jobs, t.session_history)


def placement_count(t: Tables, p: Period | None, name: str, distinct: bool = False) -> DataFrame:
    """Placements in known documents of images uploaded in ``p`` (all time if None)."""
    rows = known_placements(_images(t, p), t.doc_pages, t.doc_md)
    agg = F.count_distinct("image_id") if distinct else F.count(F.lit(1))
    return rows.agg(agg.alias(name))


def image_uploads(t: Tables, p: Period, distinct: bool = False) -> DataFrame:
    return placement_count(t, p, "image_uploads", distinct)


def total_images(t: Tables, distinct: bool = False) -> DataFrame:
    return placement_count(t, None, "total_images", distinct)


def placement_totals(t: Tables, p: Period) -> DataFrame:
    """``image_uploads, total_images`` in one pass: placements in ``p`` and all time."""
    rows = known_placements(t.images.select("image_id", in_period(F.col("created"), p).alias("inside")),
                            t.doc_pages, t.doc_md, keys=("inside",))
    return rows.agg(
        F.count_if(F.col("inside")).alias("image_uploads"),
        F.count(F.lit(1)).alias("total_images"),
    )


def placements_by_uploader(images: DataFrame, t: Tables, keys: tuple[str, ...] = ()) -> DataFrame:
    """``uploader, image_id, n``: placements of ``images`` in known documents.

    Images with a true ``inside`` are counted one by one, all others together. ``keys`` of
    ``images`` are grouped by as well.
    """
    own = images.select("image_id", "inside", *keys)
    placed = t.doc_pages.select("image_id", "docid").join(own, "image_id").join(t.doc_md.select("docid", "uploader"), "docid")
    return placed.groupBy(*keys, "uploader", F.when(F.col("inside"), F.col("image_id")).alias("image_id")).agg(F.count(F.lit(1)).alias("n"))


def totals_and_uploaders(t: Tables, p: Period, k: int = UPLOADERS_TOP) -> tuple[DataFrame, DataFrame]:
    """``placement_totals`` and ``top_uploaders`` from one join of images, pages and documents.

    Spark shuffles the aggregate by uploader and image once for both, as both use its count.
    """
    by_image = placements_by_uploader(t.images.withColumn("inside", in_period(F.col("created"), p)), t)
    totals = by_image.agg(F.sum(F.when(F.col("image_id").isNotNull(), F.col("n"))).alias("image_uploads"), F.sum("n").alias("total_images"))
    images = F.count_if(F.col("image_id").isNotNull() & (F.col("n") > 0)).alias("images")
    uploaders = by_image.groupBy("uploader").agg(images).where("images > 0")
    return totals, top_k(uploaders, by_count("images", "uploader"), k).select("rank", "uploader", "images")


def mobile_totals(t: Tables, p: Period) -> DataFrame:
    """``mobile_uploads, total_mobile_images`` in one pass over placements and Android jobs."""
    imgs = t.images.select(
        "image_id", in_period(F.col("created"), p).alias("inside"), F.lit(True).alias("always")
    )
    return mobile_row_sums(imgs, t.doc_pages, t.jobs, t.session_history,
                           {"mobile_uploads": "inside", "total_mobile_images": "always"})


def top_uploaders(t: Tables, p: Period, k: int = UPLOADERS_TOP) -> DataFrame:
    """``rank, uploader, images``: uploaders with the most distinct images uploaded in ``p``."""
    per = (
        _upload_lineage(_images(t, p), t.doc_pages, t.doc_md)
        .groupBy("uploader")
        .agg(F.count_distinct("image_id").alias("images"))
    )
    return top_k(per, by_count("images", "uploader"), k).select("rank", "uploader", "images")


def mobile_count(t: Tables, p: Period | None, name: str, distinct: bool = False) -> DataFrame:
    """Mobile lineage rows (or distinct images) of images uploaded in ``p``."""
    imgs = _images(t, p)
    if distinct:
        return mobile_images(imgs, t.doc_pages, t.jobs, t.session_history).agg(F.count(F.lit(1)).alias(name))
    rows = mobile_row_counts(imgs, t.doc_pages, t.jobs, t.session_history)
    return rows.select(null_as_zero("mobile_rows").alias(name))


def mobile_uploads(t: Tables, p: Period, distinct: bool = False) -> DataFrame:
    return mobile_count(t, p, "mobile_uploads", distinct)


def total_mobile_images(t: Tables, distinct: bool = False) -> DataFrame:
    return mobile_count(t, None, "total_mobile_images", distinct)


def top_mobile_uploaders(t: Tables, p: Period, k: int = MOBILE_UPLOADERS_TOP) -> DataFrame:
    """``rank, userid, images``: Android-job owners with the most distinct images in ``p``."""
    per = mobile_images_per_owner(_images(t, p), t.doc_pages, t.jobs, t.session_history)
    return top_k(per, by_count("images", "userid"), k).select("rank", "userid", "images")


def approx_distinct_uploaded_images(t: Tables, lg_k: int = 14) -> DataFrame:
    """``uploader, images_estimate``: estimated distinct images per uploader, all time.

    A sketch of ``2 ** lg_k`` buckets is off by about 0.7% at the default and counts
    small uploaders exactly.
    """
    return (
        upload_lineage(t)
        .groupBy("uploader")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("image_id", F.lit(lg_k))).cast("double").alias("images_estimate"))
    )


_PERIOD = "i.created BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-17 00:00:00'"
_LINEAGE = """images i JOIN doc_pages dp ON dp.image_id = i.image_id JOIN doc_md d ON d.docid = dp.docid"""
_MOBILE = """images i JOIN doc_pages dp ON dp.image_id = i.image_id JOIN jobs j ON j.docid = dp.docid
JOIN session_history s ON s.session_history_id = j.session_history_id AND contains(s.useragent, 'Android')"""

UPLOAD_LINEAGE_SQL = f"SELECT dp.page_id, i.image_id, dp.docid, i.created, d.uploader FROM {_LINEAGE}"
MOBILE_LINEAGE_SQL = f"SELECT dp.page_id, i.image_id, dp.docid, j.job_id, j.userid, i.created FROM {_MOBILE}"
IMAGE_UPLOADS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS image_uploads FROM {_LINEAGE} WHERE {_PERIOD}"
DISTINCT_IMAGE_UPLOADS_SQL = (
    f"SELECT CAST(count(DISTINCT i.image_id) AS BIGINT) AS image_uploads FROM {_LINEAGE} WHERE {_PERIOD}"
)
TOTAL_IMAGES_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_images FROM {_LINEAGE}"
TOTAL_DISTINCT_IMAGES_SQL = f"SELECT CAST(count(DISTINCT i.image_id) AS BIGINT) AS total_images FROM {_LINEAGE}"
MOBILE_UPLOADS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS mobile_uploads FROM {_MOBILE} WHERE {_PERIOD}"
DISTINCT_MOBILE_UPLOADS_SQL = (
    f"SELECT CAST(count(DISTINCT i.image_id) AS BIGINT) AS mobile_uploads FROM {_MOBILE} WHERE {_PERIOD}"
)
TOTAL_MOBILE_IMAGES_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_mobile_images FROM {_MOBILE}"
TOTAL_DISTINCT_MOBILE_IMAGES_SQL = (
    f"SELECT CAST(count(DISTINCT i.image_id) AS BIGINT) AS total_mobile_images FROM {_MOBILE}"
)
TOP_UPLOADERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY images DESC, uploader ASC NULLS LAST) AS INTEGER) AS rank, uploader, images
FROM (SELECT d.uploader, CAST(count(DISTINCT i.image_id) AS BIGINT) AS images
      FROM {_LINEAGE} WHERE {_PERIOD} GROUP BY d.uploader)
QUALIFY rank <= 6
"""
TOP_MOBILE_UPLOADERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY images DESC, userid ASC NULLS LAST) AS INTEGER) AS rank, userid, images
FROM (SELECT j.userid, CAST(count(DISTINCT i.image_id) AS BIGINT) AS images
      FROM {_MOBILE} WHERE {_PERIOD} GROUP BY j.userid)
QUALIFY rank <= 6
"""
