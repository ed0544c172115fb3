"""Load of the worker modules by the hour, for capacity planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.durations import MS_PER_HOUR
from pagetally.functions.period import midnight


def worker_load(jobs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``hour, module_name, jobs, busy_ms, peak_jobs`` of each hour in which a module's jobs run.

    Covers the whole days ``first`` to ``last``; jobs that reach beyond are cut there.
    A job runs from its start up to, but not including, its end.

    Starts and ends are first added up by the millisecond, so an hour of a busy module
    has a bounded number of rows, and a job of many days has no more rows than a short one.
    """
    begin = int(dt.datetime.combine(first, dt.time(), dt.timezone.utc).timestamp() * 1000)
    hours = 24 * ((last - first).days + 1)
    length = hours * MS_PER_HOUR
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    runs = jobs.where((F.col("endtime") > F.col("starttime")) & (F.col("starttime") < begin + length) & (F.col("endtime") > begin))
    edges = F.array(
        F.struct(F.greatest(F.col("starttime") - begin, zero).alias("at"), one.alias("started"), zero.alias("ended")),
        F.struct((F.col("endtime") - begin).alias("at"), zero.alias("started"), one.alias("ended")),
    )
    edges = runs.select("module_name", F.inline(edges)).where(F.col("at") < length)
    edges = edges.groupBy("module_name", "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    # Every hour begins with a row of its own, also where nothing starts or ends.
    marks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: h.cast("long") * MS_PER_HOUR)).alias("at")
    edges = edges.union(edges.select("module_name").distinct().select("module_name", marks, zero, zero))

    edges = edges.withColumn("h", F.expr(f"cast(at div {MS_PER_HOUR} as int)")).withColumn("left", (F.col("h") + 1) * F.lit(MS_PER_HOUR).cast("long") - F.col("at"))
    change = F.col("started") - F.col("ended")
    edges = edges.withColumn("running", F.sum(change).over(Window.partitionBy("module_name", "h").orderBy("at")))
    by_hour = edges.groupBy("module_name", "h").agg(
        F.sum("started").alias("started"), F.sum(change).alias("change"), F.max("running").alias("running"), F.sum(change * F.col("left")).alias("busy"),
        F.sum(F.when(F.col("left") == MS_PER_HOUR, F.col("ended")).otherwise(0)).alias("ended_before"),
    )
    earlier = Window.partitionBy("module_name").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = by_hour.withColumn("before", F.coalesce(F.sum("change").over(earlier), zero))
    return by_hour.select(
        (midnight(first) + F.make_dt_interval(F.lit(0), F.col("h"))).alias("hour"), "module_name",
        (F.col("before") - F.col("ended_before") + F.col("started")).alias("jobs"),
        (F.col("before") * MS_PER_HOUR + F.col("busy")).alias("busy_ms"), (F.col("before") + F.col("running")).alias("peak_jobs"),
    ).where("jobs > 0")


WORKER_LOAD_SQL = """
WITH runs AS (
  SELECT job_id, module_name, greatest(starttime, epoch_ms(TIMESTAMP '2024-01-01')) AS s, least(endtime, epoch_ms(TIMESTAMP '2024-04-01')) AS e
  FROM jobs WHERE endtime > starttime AND starttime < epoch_ms(TIMESTAMP '2024-04-01') AND endtime > epoch_ms(TIMESTAMP '2024-01-01')
), parts AS (
  SELECT module_name, h, greatest(s, h * 3600000) AS s, least(e, (h + 1) * 3600000) AS e
  FROM (SELECT *, unnest(range(s // 3600000, (e - 1) // 3600000 + 1)) AS h FROM runs)
), edges AS (
  SELECT module_name, h, s AS edge, 1 AS change FROM parts UNION ALL SELECT module_name, h, e, -1 FROM parts
), running AS (
  SELECT module_name, h, sum(change) OVER (PARTITION BY module_name, h ORDER BY edge, change ROWS UNBOUNDED PRECEDING) AS n FROM edges
), peaks AS (SELECT module_name, h, max(n) AS n FROM running GROUP BY ALL)
SELECT make_timestamp(h * 3600000000) AS hour, module_name, count(*) AS jobs, CAST(sum(e - s) AS BIGINT) AS busy_ms, CAST(any_value(n) AS BIGINT) AS peak_jobs
FROM parts JOIN peaks USING (module_name, h) GROUP BY module_name, h
"""
