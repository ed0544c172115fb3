"""Daily image placements and distinct images per uploader, from the upload stream.

``images`` is read as an append-only stream; ``doc_pages`` and ``doc_md`` are
tables. Each micro-batch joins only the images that arrived to their pages and
stores one row per image and uploader, by day and batch. A day's totals are
written once an image of a much later day has arrived. An image that comes
later still rewrites the totals of its day, so none is ever left out.

A repeated batch replaces its own rows and writes the same totals again, so a
stopped job resumes without losing or counting anything twice. Pages added after
an image's batch are not revisited.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetally.operators.joins import upload_lineage
from pagetally.schema import IMAGES
from pagetally.sources.tables import Tables, read_tables
from pagetally.streaming.common import job_folder, replace_partitions, stream_source

DAYS_OPEN = 4
ARRIVALS = "image_id bigint, uploader string, placements bigint, day date, batch bigint"
TOTALS = "uploader string, placements bigint, images bigint, day date"
OUTPUT_COLUMNS = ("day", "uploader", "placements", "images")


def daily_upload_stream(spark: SparkSession, source: str, t: Tables, output_path: str, checkpoint: str,
                        days_open: int = DAYS_OPEN, files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` (a path pattern of image files).

    A day is closed, and its totals written, when an image arrives that was
    uploaded at least ``days_open`` days after it.
    """
    reader = spark.readStream.schema(IMAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    images = reader.parquet(source).where(F.col("created").isNotNull()).select("image_id", "created")
    for part, schema, keys in (("arrivals", ARRIVALS, ("day", "batch")), ("totals", TOTALS, ("day",))):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*keys).parquet(f"{output_path}/{part}")

    def store(batch: DataFrame, batch_id: int) -> None:
        arrived = (
            upload_lineage(batch, t.doc_pages, t.doc_md)
            .groupBy(F.to_date("created").alias("day"), "image_id", "uploader")
            .agg(F.count(F.lit(1)).alias("placements"))
            .withColumn("batch", F.lit(batch_id).cast("long"))
        )
        replace_partitions(arrived, f"{output_path}/arrivals", "day", "batch")
        arrivals = _arrivals(spark, output_path)
        touched = _days(arrivals.where(F.col("batch") == batch_id))
        if touched:
            written = _days(_totals(spark, output_path))
            due = _days(arrivals.where(F.col("day") <= max(touched) - dt.timedelta(days_open))) - written
            days = due | (touched & written)
            if days:
                replace_partitions(_summed(arrivals.where(F.col("day").isin(days))), f"{output_path}/totals", "day")

    writer = images.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_uploads(t: Tables) -> DataFrame:
    """Batch definition: ``day, uploader, placements, images`` over the whole tables."""
    return (
        upload_lineage(t.images.where(F.col("created").isNotNull()), t.doc_pages, t.doc_md)
        .groupBy(F.to_date("created").alias("day"), "uploader")
        .agg(F.count(F.lit(1)).alias("placements"), F.count_distinct("image_id").alias("images"))
    )


def read_closed_days(spark: SparkSession, output_path: str) -> DataFrame:
    """Totals of the days closed so far."""
    return _totals(spark, output_path).select(*OUTPUT_COLUMNS)


def read_daily_uploads(spark: SparkSession, output_path: str) -> DataFrame:
    """Totals of every day: closed ones as written, open ones summed from what has arrived."""
    closed = read_closed_days(spark, output_path)
    still_open = _arrivals(spark, output_path).where(~F.col("day").isin(_days(closed)))
    return closed.unionByName(_summed(still_open))


def daily_upload_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process all available images of ``source_dir`` and return every day's rows."""
    t = read_tables(spark, source_dir)
    folder = job_folder(spark, "daily_uploads", source_dir)
    q = daily_upload_stream(spark, stream_source(source_dir, "images"), t, f"{folder}/days", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_daily_uploads(spark, f"{folder}/days")


def _arrivals(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(ARRIVALS).parquet(f"{output_path}/arrivals")


def _totals(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(f"{output_path}/totals")


def _days(rows: DataFrame) -> set[dt.date]:
    """The calendar days that ``rows`` cover, read from partition values."""
    return {r.day for r in rows.select("day").distinct().collect()}


def _summed(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("day", "uploader").agg(
        F.sum("placements").alias("placements"), F.count_distinct("image_id").alias("images")
    ).select(*OUTPUT_COLUMNS)
