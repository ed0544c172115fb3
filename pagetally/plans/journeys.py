"""How documents pass through layout analysis, recognition and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, DOC_EXPORTED, Categories


def document_journeys(documents: DataFrame, jobs: DataFrame, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """Every document with the start of its first finished layout job, of the first recognition after it, and of the first export after that.

    A missing step leaves it and all later ones null. Each step looks only at jobs since the
    one before, so earlier and repeated jobs change nothing.
    """
    finished = jobs.where((F.col("state") == c.finished_state) & F.col("started").isNotNull() & F.col("docid").isNotNull())
    out = documents.select("docid", "uploaded")
    out = _next_step(out, finished, F.col("module_name").isin(*c.la_modules), "uploaded", "layout_at")
    out = _next_step(out, finished, F.col("module_name") == c.htr_module, "layout_at", "recognised_at")
    return _next_step(out, finished, F.col("type") == DOC_EXPORTED, "recognised_at", "exported_at")


def _next_step(documents: DataFrame, jobs: DataFrame, kind: Column, after: str, name: str) -> DataFrame:
    """Adds the start of each document's first job of a kind since the time in ``after``."""
    # Equal starts are merged first, so that a document with very many jobs sends fewer rows.
    starts = jobs.where(kind).select(F.col("docid").alias("id"), "started").distinct()
    since = documents.select("docid", after).where(F.col(after).isNotNull())
    found = since.join(starts, (F.col("docid") == F.col("id")) & (F.col("started") >= F.col(after))).groupBy("docid").agg(F.min("started").alias(name))
    return documents.join(found, "docid", "left")


DOCUMENT_JOURNEYS_SQL = """
WITH j AS (SELECT docid, started, module_name, type FROM jobs WHERE state = 'FINISHED' AND started IS NOT NULL),
l AS (SELECT d.docid, d.uploaded, (SELECT min(started) FROM j WHERE j.docid = d.docid AND started >= d.uploaded AND module_name IN ('LaModule', 'NcsrLaModule')) AS layout_at FROM doc_md d),
r AS (SELECT l.*, (SELECT min(started) FROM j WHERE j.docid = l.docid AND started >= l.layout_at AND module_name = 'CITlabHtrAppModule') AS recognised_at FROM l)
SELECT r.*, (SELECT min(started) FROM j WHERE j.docid = r.docid AND started >= r.recognised_at AND type = 'Export Document') AS exported_at FROM r
"""
