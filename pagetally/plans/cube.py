"""Jobs and runtime by week, worker module, state and mobile client, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import job_duration, null_as_zero

DIMENSIONS = ("week", "module_name", "state", "mobile")


def usage_cube(jobs: DataFrame, sessions: DataFrame, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``jobs`` and ``runtime_ms`` for every subset of ``DIMENSIONS``.

    ``grouped_by`` names the columns a row is broken down by, so a null in one of them is told
    from a subtotal. ``week`` is the Monday on or before the start. ``mobile`` tells whether the
    job's session is one of the Android app; it is null without a session or user agent.
    """
    day = F.to_date("started")
    own = jobs.select(F.date_sub(day, F.weekday(day)).alias("week"), "module_name", "state", "session_history_id", job_duration().alias("ms"))
    # Jobs are added up by session before sessions are looked up, and by all dimensions before subtotals.
    own = own.groupBy("week", "module_name", "state", "session_history_id").agg(F.count("*").alias("jobs"), F.sum("ms").alias("ms"))
    mobile = sessions.select("session_history_id", F.contains("useragent", F.lit(c.mobile_agent_marker)).alias("mobile"))
    cells = own.join(mobile, "session_history_id", "left").groupBy(*DIMENSIONS).agg(F.sum("jobs").alias("jobs"), F.sum("ms").alias("ms"))
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS])
    cube = cells.cube(*DIMENSIONS).agg(named.alias("grouped_by"), F.sum("jobs").alias("jobs"), null_as_zero(F.sum("ms")).alias("runtime_ms"))
    return cube.select("grouped_by", *DIMENSIONS, "jobs", "runtime_ms")


USAGE_CUBE_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('week', started) AS DATE) AS week, module_name, state, contains(useragent, 'Android') AS mobile, endtime - starttime AS ms
  FROM jobs LEFT JOIN session_history USING (session_history_id)
)
SELECT concat_ws(',', CASE WHEN grouping(week) = 0 THEN 'week' END, CASE WHEN grouping(module_name) = 0 THEN 'module_name' END,
  CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(mobile) = 0 THEN 'mobile' END) AS grouped_by,
  week, module_name, state, mobile, count(*) AS jobs, CAST(coalesce(sum(ms), 0) AS BIGINT) AS runtime_ms
FROM j GROUP BY CUBE (week, module_name, state, mobile)
"""
