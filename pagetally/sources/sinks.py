"""Report tables.

Reports are stored as Parquet partitioned by ``days`` and ``as_of``. Writes use
dynamic partition overwrite: a rerun replaces exactly the periods it writes
and leaves every other stored period alone, so daily, weekly, monthly and
backfill runs can share one table and be retried safely.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("days", "as_of")


def report_sink(reports: DataFrame, path: str) -> None:
    """Write report rows, replacing only the ``(days, as_of)`` partitions present."""
    (
        reports.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a report table back with typed period columns."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn("as_of", F.col("as_of").cast("date")).withColumn("days", F.col("days").cast("int"))


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. A local session without that
    setting gets a temporary folder of its own; on a cluster the setting is
    required, since executors can't see each other's disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="pagetally-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def warehouse_folder(spark: SparkSession) -> str:
    """Where named report tables live: the session's SQL warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder, for one run's own tables."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to a new table in the shared folder and read them from there.

    Later steps then start from files that outlive any executor, and each
    reads only the columns it needs.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
