"""Upload lineage joins.

Two join paths connect an uploaded image to the report:

* **upload lineage**: ``images -image_id- doc_pages -docid- doc_md``; one row
  per placement of an image in a known document. ``doc_md`` has one row per
  document, so the join never multiplies rows.
* **mobile lineage**: ``images -image_id- doc_pages -docid- jobs
  -session_history_id- session_history`` restricted to Android sessions. It is
  many-to-many on ``docid``: every Android job on a document repeats all of
  its placements.

At scale the mobile fan-out is never materialised for the counts. Placements
and Android jobs are each pre-aggregated per document and the products summed,
and distinct images per job owner are counted through *document-set
signatures* (see :func:`mobile_images_per_owner`), so a hot document with many
pages and many job owners costs one row per owner, not pages x owners.
Joins are left to Catalyst and adaptive execution: small sides are broadcast
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
and a skewed ``docid`` partition is split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.config import MOBILE_AGENT_MARKER
from pagetally.operators.filters import pattern_filter


def upload_lineage(images: DataFrame, doc_pages: DataFrame, doc_md: DataFrame) -> DataFrame:
    """``page_id, image_id, docid, created, uploader`` per placement in a known document."""
    return (
        doc_pages.select("page_id", "image_id", "docid")
        .join(images.select("image_id", "created"), "image_id")
        .join(doc_md.select("docid", "uploader"), "docid")
        .select("page_id", "image_id", "docid", "created", "uploader")
    )


def known_placements(images: DataFrame, doc_pages: DataFrame, doc_md: DataFrame,
                     keys: Iterable[str] = ()) -> DataFrame:
    """Placements of ``images`` in known documents, without the uploader payload.

    ``doc_md`` is keyed by ``docid``, so a semi-join gives the same rows as the
    inner join and ships no columns from it. ``keys`` are carried from ``images``.
    """
    keys = list(keys)
    return (
        doc_pages.select("image_id", "docid")
        .join(images.select("image_id", *keys), "image_id")
        .join(doc_md.select("docid"), "docid", "left_semi")
    )


def android_sessions(sessions: DataFrame, marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """Sessions whose user agent contains ``marker`` with exactly that case."""
    return pattern_filter(sessions, "useragent", marker)


def android_jobs(jobs: DataFrame, sessions: DataFrame, marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """Jobs belonging to an Android session (``session_history`` is keyed by id)."""
    ids = android_sessions(sessions, marker).select("session_history_id")
    return jobs.join(ids, "session_history_id", "left_semi")


def mobile_lineage(images: DataFrame, doc_pages: DataFrame, jobs: DataFrame, sessions: DataFrame,
                   marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """Every (placement, Android job on the same document) pair, fully materialised."""
    aj = android_jobs(jobs, sessions, marker).select("job_id", "docid", "userid")
    return (
        doc_pages.select("page_id", "image_id", "docid")
        .join(images.select("image_id", "created"), "image_id")
        .join(aj, "docid")
        .select("page_id", "image_id", "docid", "job_id", "userid", "created")
    )


def android_jobs_per_doc(jobs: DataFrame, sessions: DataFrame, marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """``docid, android_jobs``: number of Android-session jobs on each document."""
    return (
        android_jobs(jobs.where(F.col("docid").isNotNull()), sessions, marker)
        .groupBy("docid")
        .agg(F.count(F.lit(1)).alias("android_jobs"))
    )


def mobile_row_counts(images: DataFrame, doc_pages: DataFrame, jobs: DataFrame, sessions: DataFrame,
                      keys: Iterable[str] = (), marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """Exact number of mobile-lineage rows, per ``keys`` carried from ``images``.

    Equals ``mobile_lineage(...).groupBy(keys).count()`` but joins one row per
    document and key on each side instead of expanding pages x jobs.
    """
    keys = list(keys)
    per_doc = (
        doc_pages.select("image_id", "docid")
        .join(images.select("image_id", *keys), "image_id")
        .groupBy("docid", *keys)
        .agg(F.count(F.lit(1)).alias("placements"))
    )
    joined = per_doc.join(android_jobs_per_doc(jobs, sessions, marker), "docid")
    total = F.sum(F.col("placements") * F.col("android_jobs")).alias("mobile_rows")
    return joined.groupBy(*keys).agg(total) if keys else joined.agg(total)


def mobile_row_sums(images: DataFrame, doc_pages: DataFrame, jobs: DataFrame, sessions: DataFrame,
                    flags: dict[str, str], marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """One row of exact mobile-lineage row counts, one per boolean image column in ``flags``.

    ``flags`` maps an output name to a boolean column of ``images`` (for example
    "uploaded in the period", or a constant true for all time), so several
    totals share one pass over placements and jobs.
    """
    per_doc = (
        doc_pages.select("image_id", "docid")
        .join(images.select("image_id", *flags.values()), "image_id")
        .groupBy("docid")
        .agg(*[F.count_if(F.col(col)).alias(name) for name, col in flags.items()])
    )
    joined = per_doc.join(android_jobs_per_doc(jobs, sessions, marker), "docid")
    return joined.agg(*[
        F.coalesce(F.sum(F.col(name) * F.col("android_jobs")), F.lit(0).cast("long")).alias(name)
        for name in flags
    ])


def mobile_docs(jobs: DataFrame, sessions: DataFrame, marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """Distinct ``docid`` with at least one Android-session job.

    Read off ``android_jobs_per_doc`` with its count kept in the plan: where a
    job needs both (row totals and owner counts of one report), Spark then
    scans and aggregates the Android jobs once and reuses that exchange.
    """
    return android_jobs_per_doc(jobs, sessions, marker).where(F.col("android_jobs") > 0).select("docid")


def mobile_images(images: DataFrame, doc_pages: DataFrame, jobs: DataFrame, sessions: DataFrame,
                  keys: Iterable[str] = (), marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """``image_id`` (plus ``keys``) of images placed on a document with an Android job.

    One row per image: distinct images of the mobile lineage, found by semi-joins.
    """
    keys = list(keys)
    linked = doc_pages.select("image_id", "docid").join(mobile_docs(jobs, sessions, marker), "docid", "left_semi")
    return images.select("image_id", *keys).join(linked.select("image_id"), "image_id", "left_semi")


_SIG = ["sig_docs", "sig_lo", "sig_hi", "sig_xor", "sig_sum"]
_KEY = _SIG + ["sig_ok", "sig_solo"]


def mobile_images_per_owner(images: DataFrame, doc_pages: DataFrame, jobs: DataFrame, sessions: DataFrame,
                            keys: Iterable[str] = (), marker: str = MOBILE_AGENT_MARKER) -> DataFrame:
    """``keys..., userid, images``: distinct images per Android-job owner.

    An owner counts an image when the image sits on any document the owner has
    an Android job on. Images are grouped by the set of such documents they sit
    on (usually one document, a few for duplicated documents), summarised by an
    order-independent signature (size, min, max, two hash folds). The owner
    join then runs on signatures: a hot document contributes one signature per
    owner rather than one row per page and owner.

    The signature is verified: a signature whose documents, unioned over its
    images, outnumber its recorded size would be a hash collision, and its
    images fall back to per-image keys, so the count stays exact.
    """
    keys = list(keys)
    owners = (
        android_jobs(jobs.where(F.col("docid").isNotNull()), sessions, marker)
        .select("docid", "userid").distinct()
    )
    # Only the given images need signatures: restrict placements to them first.
    links = (
        doc_pages.select("image_id", "docid")
        .join(images.select("image_id"), "image_id", "left_semi")
        .join(mobile_docs(jobs, sessions, marker), "docid", "left_semi")
        .distinct()
    )
    sig = links.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("sig_docs"),
        F.min("docid").alias("sig_lo"),
        F.max("docid").alias("sig_hi"),
        F.bit_xor(F.xxhash64("docid")).alias("sig_xor"),
        F.sum(F.pmod(F.xxhash64(F.col("docid"), F.lit("fold")), F.lit(2_147_483_647))).alias("sig_sum"),
    )
    verified = (
        links.join(sig, "image_id").select(*_SIG, "docid").distinct()
        .groupBy(*_SIG).agg(F.count(F.lit(1)).alias("union_docs"))
        .select(*_SIG, (F.col("union_docs") == F.col("sig_docs")).alias("sig_ok"))
    )
    image_key = sig.join(verified, _SIG).select(
        "image_id", *_SIG, "sig_ok",
        F.when(F.col("sig_ok"), F.lit(0).cast("long")).otherwise(F.col("image_id")).alias("sig_solo"),
    )
    key_owner = (
        links.join(image_key, "image_id").select(*_KEY, "docid").distinct()
        .join(owners, "docid")
        .select(*_KEY, "userid").distinct()
    )
    key_images = (
        images.select("image_id", *keys)
        .join(image_key, "image_id")
        .groupBy(*_KEY, *keys)
        .agg(F.count(F.lit(1)).alias("n_images"))
    )
    return (
        key_owner.join(key_images, _KEY)
        .groupBy(*keys, "userid")
        .agg(F.sum("n_images").alias("images"))
    )
