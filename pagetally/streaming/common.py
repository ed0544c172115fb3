"""Shared pieces of the streaming jobs.

Streaming watermarks need ``timestamp`` (instant) columns, while the platform
stores wall-clock ``timestamp_ntz``. Wall-clock values are mapped to the
instant that reads the same in UTC, computed from their fields so the result
does not depend on the session time zone; daily event-time windows are then
aligned to wall-clock midnights.

Append-mode aggregations emit a day once the watermark has passed its end. When
the input has ended, the last days stay open in the state store forever; readers
complete them from the source tables, which hold exactly the rows the open state
holds (nothing within the watermark is ever dropped).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.sources.sinks import shared_folder

_MICROS_PER_DAY = 86_400_000_000

# Bumped whenever a streaming job's output or state layout changes, so a new
# layout never resumes from a checkpoint written by an older one.
STATE_VERSION = 2


def wall_clock_instant(ts: Column) -> Column:
    """The ``timestamp`` whose UTC reading equals the wall-clock ``timestamp_ntz``."""
    micros = (
        F.unix_date(F.to_date(ts)).cast("long") * _MICROS_PER_DAY
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )
    return F.timestamp_micros(micros)


def instant_day(ts: Column) -> Column:
    """UTC calendar date of an instant (inverse of :func:`wall_clock_instant` per day)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def stream_source(source_dir: str, table: str) -> str:
    """Path pattern of an exported table usable by the file stream source.

    The pattern matches the table whether it is one file or a folder of files.
    """
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Stable folder of one streaming job over one source, under the shared folder.

    Stable, so a rerun finds its checkpoint and resumes instead of starting over.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/{job}-v{STATE_VERSION}/{tag}"


def replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Write ``rows``, replacing only the partitions they fall in."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
