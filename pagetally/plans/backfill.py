"""Report backfill: the usage report of many periods in one job.

Running the single-period report once per period would rescan every table per
period. Instead every fact is assigned to a **bucket** ``(day, m)``: its
calendar day and whether it sits exactly on midnight. Facts are
pre-aggregated per bucket (and per user or uploader where a leaderboard or a
distinct count needs it), and the periods table is expanded into the buckets
each period covers::

    (as_of, N) covers (d, m) for as_of - N <= d < as_of, any m,
                  and (as_of, true)            (the closing midnight)

An equi-join on ``(day, m)`` then attributes bucket aggregates to periods,
keeping both midnights of the closed period, with no range or nested-loop
join. The expanded period table has ``2N + 1`` rows per period, bounded by the
schedule, not the data. Distinct counts stay exact: logins keep the user in the
bucket key, and an image belongs to exactly one bucket (its upload time), so
per-bucket distinct image counts add up across a period.

All-time totals are bounded by the period end (facts created at or before
``as_of`` 00:00:00), computed as running sums over per-day counts.

When the caller knows the dates the periods span (a calendar between two
dates), facts that only count inside a period (actions,
jobs, uploads per uploader or owner) are filtered to that span before
bucketing, so the filter reaches the Parquet scan and a backfill of one
quarter does not read years of history. All-time totals still read
everything before the span.

The per-bucket aggregates are the only steps that read the large tables, and
they are small (days x users at most). ``backfill_run`` checkpoints them to
the cluster's checkpoint folder, so an executor lost while periods are
attributed and folded costs a rerun of that small tail, never a rescan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.config import (
    DEFAULT_CATEGORIES,
    MOBILE_UPLOADERS_TOP,
    SAVERS_TOP,
    UPLOADERS_TOP,
    Categories,
)
from pagetally.functions.durations import job_duration, null_as_zero
from pagetally.functions.period import MONTHLY, Period, at_midnight, day_of, in_period
from pagetally.operators.filters import family_of
from pagetally.operators.joins import mobile_images_per_owner, mobile_row_counts
from pagetally.operators.ranking import by_count, by_runtime, top_k_per_group
from pagetally.plans import jobs as job_plans
from pagetally.plans.calendar import report_calendar
from pagetally.plans.report import (
    REPORT_COLUMNS,
    RUNTIME_BOARDS,
    complete_report,
    fold_blocks,
)
from pagetally.plans.runs import REPORT_TABLE
from pagetally.plans.runtimes import family_length_ok
from pagetally.plans.uploads import placements_by_uploader
from pagetally.sources.sinks import read_reports, report_sink, shared_folder
from pagetally.sources.tables import Tables, read_tables

KEY = ("as_of", "days")
BUCKET = ("day", "m")

Stage = Callable[[DataFrame], DataFrame]


def keep(df: DataFrame) -> DataFrame:
    """Leave a bucket aggregate in the plan (no lineage cut)."""
    return df


def checkpointed(spark: SparkSession) -> Stage:
    """Materialise bucket aggregates with reliable checkpoints.

    Uses the checkpoint directory the cluster configured; when the context has
    none yet it is set from ``spark.checkpoint.dir`` (or the warehouse).
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(spark)}/backfill")

    def stage(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    return stage


def with_bucket(df: DataFrame, ts: str) -> DataFrame:
    """Add ``day`` and ``m`` (exactly midnight) of timestamp column ``ts``; drops null times."""
    t = F.col(ts)
    return df.where(t.isNotNull()).withColumn("day", day_of(t)).withColumn("m", at_midnight(t))


def within(df: DataFrame, ts: str, span: Period | None) -> DataFrame:
    """Rows of ``df`` whose ``ts`` falls in ``span`` (all rows when no span is known)."""
    return df if span is None else df.where(in_period(F.col(ts), span))


def calendar_span(first: dt.date, last: dt.date) -> Period:
    """A period containing every scheduled report period with ``as_of`` between two dates."""
    return Period(last, (last - first).days + MONTHLY)


def period_buckets(periods: DataFrame) -> DataFrame:
    """``as_of, days, day, m``: the buckets each period covers."""
    spans = periods.select(
        "as_of", "days",
        F.explode(F.sequence(F.date_sub("as_of", F.col("days")), F.col("as_of"))).alias("day"),
    )
    flags = F.when(F.col("day") == F.col("as_of"), F.array(F.lit(True))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    return spans.select("as_of", "days", "day", F.explode(flags).alias("m"))


def attribute(bucketed: DataFrame, pb: DataFrame) -> DataFrame:
    """Join bucket aggregates to the periods covering them."""
    return bucketed.join(pb, list(BUCKET))


def running_totals(daily: DataFrame, periods: DataFrame, measures: list[str]) -> DataFrame:
    """``as_of, days, measures...`` counted over facts at or before ``as_of`` 00:00:00.

    ``daily`` holds per-bucket counts. They are reduced to one row per day (all,
    and at midnight), the period ends are added as empty days, and a running sum
    over days gives everything before ``as_of``; the midnight count of
    ``as_of`` itself is added. One row per calendar day, so the window stays small.
    """
    per_day = daily.groupBy("day").agg(
        *[F.sum(m).alias(m) for m in measures],
        *[F.sum(F.when(F.col("m"), F.col(m))).alias(f"{m}_mid") for m in measures],
    )
    ends = periods.select(F.col("as_of").alias("day")).distinct().select(
        "day", *[F.lit(0).cast("long").alias(m) for m in measures],
        *[F.lit(0).cast("long").alias(f"{m}_mid") for m in measures],
    )
    days = per_day.unionByName(ends).groupBy("day").agg(
        *[F.sum(c).alias(c) for m in measures for c in (m, f"{m}_mid")]
    )
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cum = days.select(
        "day",
        *[(null_as_zero(F.sum(m).over(before)) + null_as_zero(f"{m}_mid")).alias(m) for m in measures],
    )
    return periods.join(cum.withColumnRenamed("day", "as_of"), "as_of").select("as_of", "days", *measures)


def _board(df: DataFrame, order: list[Column], k: int | Column, user: str, fields: dict[str, Column],
           name: str, groups: tuple[str, ...] = KEY) -> DataFrame:
    ranked = top_k_per_group(df, list(groups), order, k)
    entry = F.struct(F.col("rank"), F.col(user).alias("user"), *[c.alias(n) for n, c in fields.items()])
    return ranked.groupBy(*groups).agg(F.array_sort(F.collect_list(entry)).alias(name))


def user_blocks(t: Tables, periods: DataFrame, pb: DataFrame, stage: Stage) -> list[DataFrame]:
    u = with_bucket(t.users.select("created", "is_active"), "created")
    daily = stage(u.groupBy(*BUCKET).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_active")).alias("activated_users"),
    ))
    new = attribute(daily, pb).groupBy(*KEY).agg(F.sum("activated_users").alias("new_users"))
    return [new, running_totals(daily, periods, ["total_users", "activated_users"])]


def activity_blocks(t: Tables, pb: DataFrame, c: Categories, span: Period | None, stage: Stage) -> list[DataFrame]:
    a = with_bucket(within(t.actions.select("time", "type_id", "user_id", "user_name"), "time", span), "time")
    login, save = (F.col("type_id") == kind for kind in (c.login_action, c.save_action))
    by_user = stage(
        a.where(login | save)
        .groupBy(*BUCKET, save.alias("save"), F.when(login, F.col("user_id")).alias("user_id"), F.when(save, F.col("user_name")).alias("user_name"))
        .agg(F.count(F.lit(1)).alias("saves"))
    )
    logins = by_user.where("user_id is not null").select(*BUCKET, "user_id")
    unique = attribute(logins, pb).groupBy(*KEY).agg(F.count_distinct("user_id").alias("unique_logins"))
    saves = by_user.where("save").select(*BUCKET, "user_name", "saves")
    per_user = attribute(saves, pb).groupBy(*KEY, "user_name").agg(F.sum("saves").alias("saves"))
    total = per_user.groupBy(*KEY).agg(F.sum("saves").alias("save_actions"))
    board = _board(per_user, by_count("saves", "user_name"), SAVERS_TOP, "user_name",
                   {"value": F.col("saves").cast("long")}, "top_savers")
    return [unique, total, board]


def job_blocks(t: Tables, pb: DataFrame, c: Categories, span: Period | None, stage: Stage) -> list[DataFrame]:
    j = with_bucket(within(t.jobs, "started", span), "started")
    conds = job_plans.counter_conditions(c)
    impls = [i for v in c.runtime_families.values() for i in v]
    timed = (F.col("state") == c.finished_state) & F.col("job_impl").isin(impls)
    # Finished jobs of the runtime families are told apart by user, all others only counted.
    by_user = stage(j.groupBy(
        *BUCKET, F.when(timed, family_of(F.col("job_impl"), c)).alias("family"), F.when(timed, F.col("userid")).alias("userid")
    ).agg(
        *[(F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(n) for n, cond in conds.items()],
        F.sum(F.when(timed, job_duration())).alias("runtime_ms"), F.sum(F.when(timed, F.col("total_work"))).alias("pages"),
    ))
    counts = by_user.groupBy(*BUCKET).agg(*[F.sum(n).alias(n) for n in conds])
    counters = attribute(counts, pb).groupBy(*KEY).agg(
        *[F.sum(n).alias(n) for n in job_plans.COUNTER_COLUMNS]
    )
    per_bucket = by_user.where("family is not null").select(*BUCKET, "family", "userid", "runtime_ms", "pages")
    per_user = attribute(per_bucket, pb).groupBy(*KEY, "family", "userid").agg(
        F.sum("runtime_ms").alias("runtime_ms"), F.sum("pages").alias("pages")
    )

    def fam_sum(fam: str, col: str) -> Column:
        return null_as_zero(F.sum(F.when(F.col("family") == fam, F.col(col))))

    totals = per_user.groupBy(*KEY).agg(
        fam_sum("training", "runtime_ms").alias("training_runtime_ms"),
        fam_sum("htr", "runtime_ms").alias("htr_runtime_ms"),
        fam_sum("htr", "pages").alias("htr_pages"),
        fam_sum("ocr", "runtime_ms").alias("ocr_runtime_ms"),
        fam_sum("la", "runtime_ms").alias("la_runtime_ms"),
        fam_sum("la", "pages").alias("la_pages"),
    )
    ranked = top_k_per_group(per_user, [*KEY, "family"], by_runtime("runtime_ms", "userid"),
                             max(c.runtime_top.values()), keep=family_length_ok(c))
    entry = F.struct(F.col("rank"), F.col("userid").alias("user"),
                     null_as_zero("runtime_ms").alias("runtime_ms"), null_as_zero("pages").alias("pages"))
    boards = ranked.groupBy(*KEY).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("family") == fam, entry))).alias(name)
        for fam, name in RUNTIME_BOARDS.items()
    ])
    return [counters, totals, boards]


def model_blocks(t: Tables, periods: DataFrame, pb: DataFrame, stage: Stage) -> list[DataFrame]:
    h = with_bucket(t.htr.select("created", "htr_id", "nr_of_words"), "created")
    daily = stage(h.groupBy(*BUCKET).agg(
        F.count("htr_id").alias("total_models"), F.sum("nr_of_words").alias("words")
    ))
    created = attribute(daily, pb).groupBy(*KEY).agg(
        F.sum("total_models").alias("models_created"), null_as_zero(F.sum("words")).alias("model_words")
    )
    return [created, running_totals(daily, periods, ["total_models"])]


def upload_blocks(t: Tables, periods: DataFrame, pb: DataFrame, span: Period | None,
                  stage: Stage) -> list[DataFrame]:
    imgs = with_bucket(t.images.select("image_id", "created"), "created")
    recent = within(imgs, "created", span)
    inside = F.lit(True) if span is None else in_period(F.col("created"), span)
    by_image = placements_by_uploader(imgs.withColumn("inside", inside), t, BUCKET)
    per_uploader = stage(by_image.groupBy(*BUCKET, "uploader").agg(F.sum("n").alias("total_images"), F.count("image_id").alias("images")))
    daily = per_uploader.groupBy(*BUCKET).agg(F.sum("total_images").alias("total_images"))
    uploads = attribute(daily, pb).groupBy(*KEY).agg(F.sum("total_images").alias("image_uploads"))
    per_period = attribute(per_uploader, pb).groupBy(*KEY, "uploader").agg(F.sum("images").alias("images"))
    board = _board(per_period, by_count("images", "uploader"), UPLOADERS_TOP, "uploader",
                   {"value": F.col("images").cast("long")}, "top_uploaders")

    mobile_daily = stage(mobile_row_counts(imgs, t.doc_pages, t.jobs, t.session_history, keys=BUCKET)
                         .withColumnRenamed("mobile_rows", "total_mobile_images"))
    mobile = attribute(mobile_daily, pb).groupBy(*KEY).agg(F.sum("total_mobile_images").alias("mobile_uploads"))
    owners = stage(mobile_images_per_owner(recent, t.doc_pages, t.jobs, t.session_history, keys=BUCKET))
    per_owner = attribute(owners, pb).groupBy(*KEY, "userid").agg(F.sum("images").alias("images"))
    mobile_board = _board(per_owner, by_count("images", "userid"), MOBILE_UPLOADERS_TOP, "userid",
                          {"value": F.col("images").cast("long")}, "top_mobile_uploaders")
    return [
        uploads, board, running_totals(daily, periods, ["total_images"]),
        mobile, mobile_board, running_totals(mobile_daily, periods, ["total_mobile_images"]),
    ]


def report_backfill(t: Tables, periods: DataFrame, c: Categories = DEFAULT_CATEGORIES,
                    span: Period | None = None, stage: Stage = keep) -> DataFrame:
    """One usage-report row per ``(as_of, days)`` of ``periods``.

    Each row depends on its own period only; periods without activity give
    zeros and empty leaderboards. Repeated periods are computed once, and
    periods shorter than one day are not report periods and are skipped.
    ``span``, when given, must contain every period; it only narrows the scans.
    ``stage`` is applied to every per-bucket aggregate (see ``checkpointed``).
    """
    periods = periods.select(F.col("as_of").cast("date").alias("as_of"), F.col("days").cast("int").alias("days"))
    periods = periods.where(F.col("days") >= 1).distinct()
    pb = period_buckets(periods)
    blocks = [
        periods,
        *user_blocks(t, periods, pb, stage),
        *activity_blocks(t, pb, c, span, stage),
        *job_blocks(t, pb, c, span, stage),
        *model_blocks(t, periods, pb, stage),
        *upload_blocks(t, periods, pb, span, stage),
    ]
    return complete_report(fold_blocks(blocks, keys=KEY))


def backfill_run(spark: SparkSession, source_dir: str, first: dt.date, last: dt.date, tables_dir: str,
                 c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """Compute every scheduled period between two dates, store them, return the stored rows."""
    t = read_tables(spark, source_dir)
    periods = report_calendar(spark, first, last)
    path = f"{tables_dir}/{REPORT_TABLE}"
    reports = report_backfill(t, periods, c, span=calendar_span(first, last), stage=checkpointed(spark))
    report_sink(reports, path)
    return read_reports(spark, path).join(periods, list(KEY), "left_semi").select(*REPORT_COLUMNS)
