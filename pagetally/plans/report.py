"""The usage report: every metric of one period in one typed row, its text, and
its mailing outbox.

The row is assembled from seven independent aggregation blocks (users,
actions, job counters, runtimes, models, uploads, mobile uploads). Blocks are one-row aggregates; they are stacked with ``unionByName`` and
folded into one row by a final aggregate, so no join is needed to put them
side by side and Spark runs the blocks' stages concurrently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import format_duration, null_as_zero
from pagetally.functions.period import Period, period_label_col
from pagetally.functions.text import format_entry, join_lines, strip_blanks
from pagetally.plans import activity, jobs, models, runtimes, uploads, users
from pagetally.sources.tables import Tables

COUNT_BOARDS = ("top_uploaders", "top_mobile_uploaders", "top_savers")
RUNTIME_BOARDS = {"training": "training_leaders", "htr": "htr_leaders", "ocr": "ocr_leaders", "la": "la_leaders"}

REPORT_COLUMNS = (
    "as_of", "days", "new_users", "unique_logins", "save_actions",
    *jobs.COUNTER_COLUMNS,
    "models_created", "model_words", "image_uploads", "mobile_uploads",
    "training_runtime_ms", "htr_runtime_ms", "htr_pages", "ocr_runtime_ms", "la_runtime_ms", "la_pages",
    "total_models", "total_images", "total_mobile_images", "total_users", "activated_users",
    *COUNT_BOARDS, *RUNTIME_BOARDS.values(),
)
SCALAR_COLUMNS = REPORT_COLUMNS[2:-7]


def count_board(board: DataFrame, user: str, value: str, name: str) -> DataFrame:
    """Fold a ranked leaderboard (at most k rows) into one ``array<struct<rank,user,value>>``."""
    entry = F.struct(F.col("rank"), F.col(user).alias("user"), F.col(value).cast("long").alias("value"))
    return board.agg(F.array_sort(F.collect_list(entry)).alias(name))


def _runtime_entry() -> Column:
    return F.struct(
        F.col("rank"), F.col("userid").alias("user"), F.col("runtime_ms"), F.col("pages")
    )


def runtime_blocks(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> list[DataFrame]:
    """Runtime totals and the four leaderboards from one per-family-and-user aggregate."""
    per_user = runtimes.runtime_by_family_user(t, p, c)

    def fam_sum(fam: str, col: str) -> Column:
        return null_as_zero(F.sum(F.when(F.col("family") == fam, F.col(col))))

    totals = per_user.agg(
        fam_sum("training", "runtime_ms").alias("training_runtime_ms"),
        fam_sum("htr", "runtime_ms").alias("htr_runtime_ms"),
        fam_sum("htr", "pages").alias("htr_pages"),
        fam_sum("ocr", "runtime_ms").alias("ocr_runtime_ms"),
        fam_sum("la", "runtime_ms").alias("la_runtime_ms"),
        fam_sum("la", "pages").alias("la_pages"),
    )
    leaders = runtimes.runtime_leaderboards(t, p, c).agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("family") == fam, _runtime_entry()))).alias(name)
            for fam, name in RUNTIME_BOARDS.items()
        ]
    )
    return [totals, leaders]


def report_blocks(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> list[DataFrame]:
    """The one-row aggregates making up a report."""
    counts, savers = activity.counts_and_savers(t, p, c=c)
    placements, uploaders = uploads.totals_and_uploaders(t, p)
    return [
        users.user_counts(t, p),
        counts,
        count_board(savers, "user_name", "saves", "top_savers"),
        jobs.job_counters(t, p, c),
        models.model_counts(t, p),
        placements,
        count_board(uploaders, "uploader", "images", "top_uploaders"),
        uploads.mobile_totals(t, p),
        count_board(uploads.top_mobile_uploaders(t, p), "userid", "images", "top_mobile_uploaders"),
        *runtime_blocks(t, p, c),
    ]


def fold_blocks(blocks: list[DataFrame], keys: tuple[str, ...] = ()) -> DataFrame:
    """Stack blocks that each fill some report columns and fold them per ``keys``."""
    stacked = blocks[0]
    for b in blocks[1:]:
        stacked = stacked.unionByName(b, allowMissingColumns=True)
    cols = [c for c in REPORT_COLUMNS if c in stacked.columns and c not in keys]
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in cols]
    return stacked.groupBy(*keys).agg(*aggs) if keys else stacked.agg(*aggs)


def complete_report(df: DataFrame) -> DataFrame:
    """Order the columns and read missing values as zeros and empty boards."""
    out = []
    for c in REPORT_COLUMNS:
        if c == "as_of":
            out.append(F.col(c).cast("date").alias(c))
        elif c == "days":
            out.append(F.col(c).cast("int").alias(c))
        elif c in COUNT_BOARDS:
            out.append(F.coalesce(F.col(c), F.array().cast("array<struct<rank:int,user:string,value:bigint>>")).alias(c))
        elif c in RUNTIME_BOARDS.values():
            out.append(F.coalesce(
                F.col(c), F.array().cast("array<struct<rank:int,user:string,runtime_ms:bigint,pages:bigint>>")
            ).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
    return df.select(*out)


def usage_report(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """One row: ``as_of, days`` and every report metric for ``p``; totals are all-time."""
    folded = fold_blocks(report_blocks(t, p, c))
    return complete_report(folded.select(F.lit(p.as_of).alias("as_of"), F.lit(p.days).alias("days"), "*"))


# ---------------------------------------------------------------- rendering


def _board_lines(board: str, unit: str = "") -> Column:
    return join_lines(F.transform(F.col(board), lambda e: format_entry(e["user"], e["value"], unit=unit)))


def _runtime_lines(board: str, with_pages: bool) -> Column:
    def line(e: Column) -> Column:
        return format_entry(e["user"], format_duration(e["runtime_ms"]), e["pages"] if with_pages else None)
    return join_lines(F.transform(F.col(board), line))


def _text(template: str) -> Column:
    """``template`` with each ``{column}`` replaced by its value; ``_ms`` columns print as durations."""
    parts = []
    for i, part in enumerate(re.split(r"[{}]", template)):
        if i % 2 == 0:
            parts.append(F.lit(part))
        else:
            parts.append(format_duration(part) if part.endswith("_ms") else F.col(part).cast("string"))
    return F.concat(*parts)


def render_report(reports: DataFrame) -> DataFrame:
    """Add ``subject`` and ``body`` text to report rows; one row in, one row out."""
    body = F.concat_ws(
        "\n",
        _text("Platform activity in the {days} day(s) up to {as_of}"),
        _text("\nPEOPLE\n{new_users} accounts were opened and {unique_logins} people signed in."),
        _text("\nJOBS\n{jobs_total} jobs ran."),
        _text("On documents: {docs_created} created, {docs_duplicated} copied, {docs_exported} exported, {docs_deleted} removed."),
        _text("On pages: {kws_jobs} keyword searches, {la_jobs} layout runs, {htr_jobs} recognition runs."),
        _text("{models_created} models were trained, on {model_words} words."),
        _text("\nUPLOADS\n{image_uploads} images were placed in documents. Top contributors:"),
        _board_lines("top_uploaders"),
        _text("\nPHONE UPLOADS\n{mobile_uploads} images came from the Android app. Top contributors:"),
        _board_lines("top_mobile_uploaders"),
        _text("\nEDITING\n{save_actions} edits were saved. Busiest editors:"),
        _board_lines("top_savers"),
        _text("\nCOMPUTING TIME\nModel training took {training_runtime_ms}"),
        _runtime_lines("training_leaders", with_pages=False),
        _text("Handwriting recognition took {htr_runtime_ms} for {htr_pages} pages"),
        _runtime_lines("htr_leaders", with_pages=True),
        _text("Print recognition took {ocr_runtime_ms}"),
        _runtime_lines("ocr_leaders", with_pages=False),
        _text("Layout recognition took {la_runtime_ms} for {la_pages} pages"),
        _runtime_lines("la_leaders", with_pages=True),
        _text("\nSINCE THE START\n{total_models} models, {total_images} placed images, {total_mobile_images} of them by phone;"),
        _text("{total_users} accounts, {activated_users} of them activated."),
    )
    subject = F.concat(period_label_col(F.col("days")), F.lit(" report from "), F.col("as_of").cast("string"))
    return reports.select("*", subject.alias("subject"), body.alias("body"))


def report_outbox(rendered: DataFrame, recipients: DataFrame) -> DataFrame:
    """``recipient, as_of, days, subject, body``: one row per report and recipients row.

    The rendered reports are few, one per period the caller asked for, so they
    are folded into one array by a scalar subquery and expanded next to each
    recipients row where it is read. The mailing list is never collected and
    nothing is joined or shuffled; a null recipient keeps its row.
    """
    mails = rendered.agg(
        F.collect_list(F.struct("as_of", "days", "subject", "body")).alias("mails")
    ).scalar()
    return recipients.select(strip_blanks(F.col("recipient")).alias("recipient"), F.inline(mails))


def all_leaderboards(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``board, rank, user, value, pages``: the report's seven leaderboards in one table."""
    def counts(board: str, df: DataFrame, user: str, value: str) -> DataFrame:
        return df.select(F.lit(board).alias("board"), "rank", F.col(user).alias("user"),
                         F.col(value).cast("long").alias("value"), F.lit(None).cast("long").alias("pages"))

    boards = [
        counts("uploaders", uploads.top_uploaders(t, p), "uploader", "images"),
        counts("mobile_uploaders", uploads.top_mobile_uploaders(t, p), "userid", "images"),
        counts("savers", activity.top_savers(t, p, c=c), "user_name", "saves"),
        runtimes.runtime_leaderboards(t, p, c).select(
            F.col("family").alias("board"), "rank", F.col("userid").alias("user"),
            F.col("runtime_ms").alias("value"), "pages",
        ),
    ]
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out
