"""Daily logins and saves per user, kept up to date from the action log stream.

The action log is read as an append-only stream. Rows are aggregated per
event-time day (wall-clock midnight to midnight, half-open) and user in
append mode behind a watermark: a day's rows are written to the output table
once the watermark has passed the day's end, exactly once. Late rows up to
the allowed lateness still count; older ones may be dropped. Progress and the
open days' state live in the checkpoint, so a stopped job resumes without
losing or double-counting rows.

The daily rows roll up to the weekly report's logins, saves and top savers
over whole calendar days (half-open, unlike the report's closed periods).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetally.config import DEFAULT_CATEGORIES, SAVERS_TOP, Categories
from pagetally.operators.ranking import by_count, top_k
from pagetally.plans.activity import daily_activity
from pagetally.schema import ACTIONS
from pagetally.sources.tables import read_tables
from pagetally.streaming.common import (
    instant_day,
    job_folder,
    stream_source,
    wall_clock_instant,
)

DEFAULT_LATENESS = "4 days"
OUTPUT_COLUMNS = ("day", "user_id", "user_name", "logins", "saves")


def daily_activity_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                          lateness: str = DEFAULT_LATENESS, files_per_trigger: int | None = None,
                          available_now: bool = True, c: Categories = DEFAULT_CATEGORIES) -> StreamingQuery:
    """Start the stream from ``source`` (a path pattern of action files)."""
    reader = spark.readStream.schema(ACTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = (
        reader.parquet(source)
        .where(F.col("time").isNotNull() & F.col("type_id").isin(c.login_action, c.save_action))
        .select(wall_clock_instant(F.col("time")).alias("event"), "user_id", "user_name", "type_id")
    )
    days = (
        rows.withWatermark("event", lateness)
        .groupBy(F.window("event", "1 day"), "user_id", "user_name")
        .agg(
            F.count_if(F.col("type_id") == c.login_action).alias("logins"),
            F.count_if(F.col("type_id") == c.save_action).alias("saves"),
        )
        .select(instant_day(F.col("window.start")).alias("day"), "user_id", "user_name", "logins", "saves")
    )
    writer = (
        days.writeStream.format("parquet").outputMode("append")
        .option("path", output_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_activity(spark: SparkSession, output_path: str, actions: DataFrame) -> DataFrame:
    """The output table, completed with the days the stream still holds open.

    Those days come from ``actions``, read from the first open midnight on.
    """
    closed = spark.read.parquet(output_path).select(*OUTPUT_COLUMNS)
    last = closed.agg(F.max("day")).first()[0]
    if last is not None:
        first_open = F.lit(f"{last + dt.timedelta(1)} 00:00:00").cast("timestamp_ntz")
        actions = actions.where(F.col("time") >= first_open)
    return closed.unionByName(daily_activity(actions).select(*OUTPUT_COLUMNS))


def daily_activity_stream_job(spark: SparkSession, source_dir: str, job: str = "daily_activity") -> DataFrame:
    """Process all available actions of ``source_dir`` and return every day's rows.

    Jobs of different names keep their own output and progress, so they can run at once.
    """
    folder = job_folder(spark, job, source_dir)
    q = daily_activity_stream(spark, stream_source(source_dir, "actions"), f"{folder}/days", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_daily_activity(spark, f"{folder}/days", read_tables(spark, source_dir).actions)


def activity_rollup(daily: DataFrame, first: dt.date, last: dt.date, k: int = SAVERS_TOP) -> DataFrame:
    """``unique_logins, save_actions, top_savers`` over whole days ``first..last``."""
    week = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    totals = week.agg(
        F.count_distinct(F.when(F.col("logins") > 0, F.col("user_id"))).alias("unique_logins"),
        F.coalesce(F.sum("saves"), F.lit(0)).cast("long").alias("save_actions"),
    )
    savers = week.where(F.col("saves") > 0).groupBy("user_name").agg(F.sum("saves").alias("saves"))
    board = top_k(savers, by_count("saves", "user_name"), k).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank"), F.col("user_name").alias("user"), F.col("saves").cast("long").alias("value")
        ))).alias("top_savers")
    )
    return totals.unionByName(board, allowMissingColumns=True).agg(
        F.first("unique_logins", ignorenulls=True).alias("unique_logins"),
        F.first("save_actions", ignorenulls=True).alias("save_actions"),
        F.first("top_savers", ignorenulls=True).alias("top_savers"),
    )


def streamed_activity_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The week of 2024-03-10 to 2024-03-16 rolled up from the streamed daily rows."""
    daily = daily_activity_stream_job(spark, source_dir, "activity_rollup")
    return activity_rollup(daily, dt.date(2024, 3, 10), dt.date(2024, 3, 16))
