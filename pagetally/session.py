"""Session settings the report jobs are designed for.

Adaptive execution re-plans joins from measured sizes (broadcasting only what
is actually small), coalesces small shuffle partitions and splits skewed ones;
the report's hot keys (one bulk-ingest account, one very large document) rely
on the skew-join split. Shuffle partitions should be sized so a partition stays
near the advisory size at the cluster's data volume. Checkpoint files a job
writes (the backfill's bucket aggregates) are removed once no DataFrame uses
them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "pagetally", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; explicit ``extra`` settings win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
