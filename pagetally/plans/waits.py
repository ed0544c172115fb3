"""How long jobs wait for a worker, from stored hourly summaries.

A summary is a KLL sketch of the waits of one hour and module. Sketches can be merged, so
the quantiles of any span of hours come from its summaries alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.streaming.common import wall_clock_instant

#: Size of a sketch. Ranks are off by less than a thousandth, and few waits are kept as they are.
SKETCH_SIZE = 4000


def store_wait_summaries(jobs: DataFrame, path: str) -> None:
    """Write ``hour, module_name, jobs, waits`` for every hour with a job that has started.

    Days are partitions; a rerun replaces the days it has jobs of.
    """
    created, started = (F.unix_millis(wall_clock_instant(F.col(c))) for c in ("created", "started"))
    known = jobs.where("started is not null and created is not null")
    hour = F.to_date("created").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("created"))
    summaries = known.groupBy(hour.alias("hour"), "module_name").agg(F.count("*").alias("jobs"), F.kll_sketch_agg_bigint(started - created, SKETCH_SIZE).alias("waits"))
    by_day = summaries.withColumn("day", F.to_date("hour")).repartition("day")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def queue_waits(spark: SparkSession, path: str, spans: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """``span_start, span_end, module_name, jobs, median_ms, p95_ms`` for spans of whole hours, ends excluded."""
    at = [[F.lit(edge).cast("timestamp_ntz") for edge in span] for span in spans]
    covering = F.filter(F.array(*[F.struct(s.alias("span_start"), e.alias("span_end")) for s, e in at]), lambda x: (F.col("hour") >= x["span_start"]) & (F.col("hour") < x["span_end"]))
    first, last = min(s for s, _ in spans), max(e for _, e in spans)
    hours = spark.read.parquet(path).where(F.col("day").between(F.lit(first.date()), F.lit(last.date())))
    merged = hours.select(F.inline(covering), "module_name", "jobs", "waits").groupBy("span_start", "span_end", "module_name").agg(F.sum("jobs").alias("jobs"), F.kll_merge_agg_bigint("waits", SKETCH_SIZE).alias("waits"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("waits", F.lit(q))
    return merged.select("span_start", "span_end", "module_name", "jobs", quantile(0.5).alias("median_ms"), quantile(0.95).alias("p95_ms"))
