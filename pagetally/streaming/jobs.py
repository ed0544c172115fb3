"""Current state of every job, kept up to date from the job history stream.

Entries may arrive long after they took effect, so none is ever too late: each
micro-batch is reduced to one row per job and stored, and such rows can be merged in
any order. ``store_job_states`` merges them into the stored table, which has one row
per job; in between, readers merge what has arrived since.

A repeated batch replaces its own rows, so a stopped job resumes without losing or
counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetally.schema import JOBS_HISTORY
from pagetally.streaming.common import job_folder, replace_partitions, stream_source

RUNNING_STATE = "RUNNING"
ROW = "job_id bigint, state string, endtime bigint, valid_from timestamp_ntz, entry_id bigint, entries bigint, runs bigint"
#: Rows of each batch, merged tables by the last batch in them, and which of those are complete.
CHANGES, STATES, COMPLETE = f"{ROW}, batch bigint", f"{ROW}, upto bigint", "upto bigint"
OUTPUT_COLUMNS = ("job_id", "state", "endtime", "valid_from", "entries", "runs")


def _merged(rows: DataFrame) -> DataFrame:
    """One row per job: its latest entry, and the numbers of entries and runs."""
    latest = F.max_by(F.struct("state", "endtime", "valid_from", "entry_id"), F.struct("valid_from", "entry_id"))
    sums = rows.groupBy("job_id").agg(latest.alias("latest"), F.sum("entries").alias("entries"), F.sum("runs").alias("runs"))
    return sums.select("job_id", "latest.*", "entries", "runs")


def job_states(history: DataFrame) -> DataFrame:
    """The state of every job from whole history rows."""
    one = F.lit(1).cast("long")
    running = (F.col("state") == RUNNING_STATE).cast("long")
    return _merged(history.select("job_id", "state", "endtime", "valid_from", "entry_id", one.alias("entries"), running.alias("runs")))


def job_state_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` (a path pattern of job history files)."""
    reader = spark.readStream.schema(JOBS_HISTORY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    for part, schema, keys in (("changes", CHANGES, ["batch"]), ("states", STATES, ["upto"]), ("complete", COMPLETE, [])):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*keys).parquet(f"{output_path}/{part}")

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = job_states(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(rows, f"{output_path}/changes", "batch")

    writer = reader.parquet(source).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _last_stored(spark: SparkSession, output_path: str) -> int:
    last = spark.read.schema(COMPLETE).parquet(f"{output_path}/complete").agg(F.max("upto")).first()[0]
    return -1 if last is None else last


def read_job_states(spark: SparkSession, output_path: str) -> DataFrame:
    """The stored table, merged with the changes that have arrived since."""
    last = _last_stored(spark, output_path)
    stored = spark.read.schema(STATES).parquet(f"{output_path}/states").where(F.col("upto") == last).drop("upto")
    newer = spark.read.schema(CHANGES).parquet(f"{output_path}/changes").where(F.col("batch") > last).drop("batch")
    return _merged(stored.union(newer))


def store_job_states(spark: SparkSession, output_path: str) -> DataFrame:
    """Merge what has arrived into a new version of the stored table and return it.

    A version counts only once it is listed as complete, so a merge that fails is done again.
    """
    last = spark.read.schema(CHANGES).parquet(f"{output_path}/changes").agg(F.max("batch")).first()[0]
    if last is not None and last > _last_stored(spark, output_path):
        replace_partitions(read_job_states(spark, output_path).withColumn("upto", F.lit(last).cast("long")), f"{output_path}/states", "upto")
        spark.createDataFrame([(last,)], COMPLETE).write.mode("append").parquet(f"{output_path}/complete")
    states = spark.read.schema(STATES).parquet(f"{output_path}/states")
    return states.where(F.col("upto") == _last_stored(spark, output_path)).select(*OUTPUT_COLUMNS)


def job_state_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process all available history of ``source_dir`` and return the state of every job."""
    folder = job_folder(spark, "job_states", source_dir)
    q = job_state_stream(spark, stream_source(source_dir, "jobs_history"), f"{folder}/jobs", f"{folder}/checkpoint")
    q.awaitTermination()
    return store_job_states(spark, f"{folder}/jobs")


JOB_STATES_SQL = """
SELECT h.job_id, h.state, h.endtime, h.valid_from, n.entries, n.runs FROM jobs_history h
JOIN (SELECT job_id, count(*) AS entries, count(*) FILTER (state = 'RUNNING') AS runs FROM jobs_history GROUP BY job_id) n USING (job_id)
QUALIFY row_number() OVER (PARTITION BY h.job_id ORDER BY h.valid_from DESC, h.entry_id DESC) = 1
"""
