"""Alerts on jobs that stay in state RUNNING for too long, from the job history stream.

The stream keeps each job's entries as state, so an entry counts however late it arrives. Every
batch brings the runs of the jobs it touched up to date in a small table of watched runs: those
that haven't ended and those over the limit. A silent job's run is an alert as soon as newer
entries of any job show that the limit has passed, and one that a late entry cuts short no
longer is.

The watched table keeps two versions. A batch writes the one that isn't current, so a repeated
batch starts from the same version again, and a stopped job neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetally.schema import JOBS_HISTORY
from pagetally.streaming.common import job_folder, replace_partitions, stream_source
from pagetally.streaming.jobs import RUNNING_STATE

LIMIT = "INTERVAL 24 HOURS"
RUN = "struct<running_since:timestamp_ntz,ended:timestamp_ntz>"
#: Each version has a row without a job, which holds the greatest ``valid_from`` so far.
WATCHED = f"job_id bigint, runs array<{RUN}>, clock timestamp_ntz, batch bigint, version int"


def _entries(history: DataFrame) -> DataFrame:
    """``(job_id, entries)``: when each entry holds from, its id and whether the job runs."""
    running = F.coalesce(F.col("state") == RUNNING_STATE, F.lit(False))
    return history.groupBy("job_id").agg(F.collect_list(F.struct("valid_from", "entry_id", running.alias("running"))).alias("entries"))


def _runs(entries: Column) -> Column:
    """The runs in a job's entries that haven't ended or are over the limit."""
    ordered = F.sort_array(entries)
    place = lambda e: F.struct(e["valid_from"], e["entry_id"])
    begins = F.filter(ordered, lambda e, i: e["running"] & ((i == 0) | ~F.get(ordered, i - 1)["running"]))
    end = lambda e: F.array_min(F.transform(F.filter(ordered, lambda x: ~x["running"] & (place(x) > place(e))), place))["valid_from"]
    runs = F.transform(begins, lambda e: F.struct(e["valid_from"].alias("running_since"), end(e).alias("ended")))
    return F.filter(runs, lambda r: r["ended"].isNull() | (r["ended"] - r["running_since"] > F.expr(LIMIT))).cast(f"array<{RUN}>")


def _alerts(watched: DataFrame) -> DataFrame:
    """The watched runs that are over the limit at the time of the newest entry."""
    now = watched.where("job_id is null").agg(F.max("clock")).scalar()
    runs = watched.where("job_id is not null").select("job_id", F.inline("runs"))
    return runs.where(F.coalesce(F.col("ended"), now) - F.col("running_since") > F.expr(LIMIT))


def stalled_jobs(history: DataFrame) -> DataFrame:
    """``job_id, running_since, ended`` of every run over the limit, from whole history rows."""
    clock = history.agg(F.max("valid_from").alias("clock"))
    return _alerts(_entries(history).select("job_id", _runs(F.col("entries")).alias("runs")).unionByName(clock, allowMissingColumns=True))


def stalled_job_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` (a path pattern of job history files)."""
    reader = spark.readStream.schema(JOBS_HISTORY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    spark.createDataFrame([], WATCHED).write.mode("append").partitionBy("version").parquet(output_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        touched = batch.select("job_id", _runs(F.col("entries")).alias("runs"), F.array_max("entries.valid_from").alias("clock"))
        before = _version(spark, output_path, batch_id - 1)
        clock = before.where("job_id is null").select("clock").union(touched.select("clock")).agg(F.max("clock").alias("clock"))
        others = before.where("job_id is not null").join(touched, "job_id", "left_anti").select("job_id", "runs")
        watched = others.union(touched.where("size(runs) > 0").select("job_id", "runs")).unionByName(clock, allowMissingColumns=True)
        watched = watched.withColumns({"batch": F.lit(batch_id).cast("long"), "version": F.lit(batch_id % 2)})
        replace_partitions(watched, output_path, "version")
        batch.unpersist()

    writer = _entries(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _version(spark: SparkSession, output_path: str, batch: int) -> DataFrame:
    return spark.read.schema(WATCHED).parquet(output_path).where((F.col("version") == batch % 2) & (F.col("batch") == batch)).drop("version", "batch")


def read_stalled_jobs(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts as of the last batch, also while the stream runs."""
    last = spark.read.schema(WATCHED).parquet(output_path).agg(F.max("batch")).first()[0]
    return _alerts(_version(spark, output_path, -1 if last is None else last))


def stalled_job_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process all available history of ``source_dir`` and return the alerts."""
    folder = job_folder(spark, "stalled_jobs", source_dir)
    stalled_job_stream(spark, stream_source(source_dir, "jobs_history"), f"{folder}/watched", f"{folder}/checkpoint").awaitTermination()
    return read_stalled_jobs(spark, f"{folder}/watched")


STALLED_JOBS_SQL = """
WITH e AS (
  SELECT *, coalesce(state = 'RUNNING', false) AS running, lag(coalesce(state = 'RUNNING', false), 1, false) OVER (PARTITION BY job_id ORDER BY valid_from, entry_id) AS before FROM jobs_history
), runs AS (
  SELECT job_id, valid_from, running, lead(valid_from) OVER (PARTITION BY job_id ORDER BY valid_from, entry_id) AS ended FROM e WHERE running != before
)
SELECT job_id, valid_from AS running_since, ended FROM runs
WHERE running AND coalesce(ended, (SELECT max(valid_from) FROM jobs_history)) - valid_from > INTERVAL 24 HOUR
"""
