"""Actions by client session, and by visit.

Both order each user's actions in time. So that a busy account isn't one task's work, users
are split by the hour or half-hour; what reaches over its start is carried on by small tables
of one row per user and hour or half-hour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.config import SAVE_ACTION

IDLE = "INTERVAL 30 MINUTES"
CLIENT_SCHEMA = "action_id bigint, user_id bigint, type_id int, time timestamp_ntz, session_history_id bigint, useragent string"


def hour_number(ts: Column | str) -> Column:
    """Hours since 1970 of a wall-clock timestamp."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by these keys to all shuffle partitions.

    Given their number, Spark doesn't merge partitions by their compressed size. These rows
    compress so well that a merged one takes gigabytes of memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def action_clients(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every action once, with the session it was made in.

    A session covers the time from login to logout, or without a logout until the user's next
    later login. Of several that cover an action, that with the latest login counts, ties to
    the greatest id. Actions outside all sessions, or without a user or time, have none.
    """
    hour = hour_number("at")
    actions = actions.select("user_id", F.col("time").alias("at"), F.lit(1).alias("kind"), F.col("action_id").alias("id"), "type_id").withColumn("hour", hour)
    sessions = sessions.select("user_id", F.col("login").alias("at"), F.lit(0).alias("kind"), F.col("session_history_id").alias("id"), "logout", "useragent").where("user_id is not null and at is not null")

    # Sessions with a logout are listed in every hour they touch, that of their login at least.
    closed = sessions.where("logout is not null").withColumn("hour", F.explode(F.sequence(hour, F.greatest(hour, hour_number("logout")))))
    # Of those without one only the last before an hour can reach into it, if no later login follows.
    unended = sessions.where("logout is null").withColumn("hour", hour)
    last = F.max_by(F.when(F.col("logout").isNull(), F.struct("at", "id", "useragent")), F.struct("at", F.col("logout").isNull(), "id"))
    logins = sessions.groupBy("user_id", hour.alias("hour")).agg(F.struct(last.alias("session")).alias("last"))
    used = actions.select("user_id", "hour").distinct().join(logins, ["user_id", "hour"], "full")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = used.select("user_id", "hour", F.last("last", ignorenulls=True).over(earlier)["session"].alias("s")).where("s is not null").select("user_id", "hour", "s.*", F.lit(0).alias("kind"))

    rows = actions.unionByName(closed, True).unionByName(unended, True).unionByName(carried, True)
    rows = _dealt(rows, "user_id", "hour").sortWithinPartitions("user_id", "hour", "at", "kind", "id")
    return rows.select("user_id", "hour", "at", "kind", "id", "type_id", "logout", "useragent").mapInArrow(_matched, CLIENT_SCHEMA)


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through each user's hour in order of time, with the sessions that may still run on a heap."""
    group, running, newest, last = None, [], 0, None
    for batch in batches:
        times, ends = (batch[c].cast(pa.int64()).to_pylist() for c in ("at", "logout"))
        found, taken, agents = [], [], []
        for i, (user, hour, kind, number) in enumerate(zip(*(batch[c].to_pylist() for c in ("user_id", "hour", "kind", "id")))):
            if (user, hour) != group:
                group, running, newest, last = (user, hour), [], 0, None
            if kind == 0:
                newest = times[i]
                heapq.heappush(running, (-newest, -number, ends[i], batch["useragent"][i].as_py()))
            elif number != last:  # copies stand next to each other
                last = number
                while running and (running[0][2] < times[i] if running[0][2] is not None else -running[0][0] < newest):
                    heapq.heappop(running)
                taken.append(i)
                found.append(-running[0][1] if running else None)
                agents.append(running[0][3] if running else None)
        own = batch.take(pa.array(taken, pa.int64()))
        yield pa.record_batch(
            [own["id"], own["user_id"], own["type_id"], own["at"], pa.array(found, pa.int64()), pa.array(agents, pa.string())],
            ["action_id", "user_id", "type_id", "time", "session_history_id", "useragent"],
        )


def user_visits(actions: DataFrame) -> DataFrame:
    """``user_id, started, ended, actions, saves`` of every visit.

    A visit is a run of a user's actions with at most 30 minutes from one to the next. Copies
    of an action count once; actions without a user or time are left out.
    """
    known = actions.where("user_id is not null and time is not null").select("action_id", "user_id", "type_id", "time")
    # Actions in the same half-hour are never parted.
    half = hour_number("time") * 2 + F.floor(F.minute("time") / 30)
    once = _dealt(known.withColumn("half", half), "user_id", "half").dropDuplicates(["user_id", "half", "action_id"])
    parts = once.groupBy("user_id", "half").agg(
        F.min("time").alias("started"), F.max("time").alias("ended"), F.count("*").alias("actions"), F.count_if(F.col("type_id") == SAVE_ACTION).alias("saves")
    )
    # There are 48 half-hours a day, so the whole life of an account fits in one window.
    order = Window.partitionBy("user_id").orderBy("half")
    gap = F.col("started") > F.lag("ended").over(order) + F.expr(IDLE)
    numbered = _dealt(parts, "user_id").withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("visit", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    visits = numbered.groupBy("user_id", "visit")
    return visits.agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("actions").alias("actions"), F.sum("saves").alias("saves")).drop("visit")


ACTION_CLIENTS_SQL = """
WITH s AS (
  SELECT *, min(login) OVER (PARTITION BY user_id ORDER BY login RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS next_login
  FROM session_history
), a AS (SELECT DISTINCT ON (action_id) action_id, user_id, type_id, time FROM actions)
SELECT a.*, s.session_history_id, s.useragent FROM a LEFT JOIN s ON a.user_id = s.user_id AND a.time >= s.login
  AND CASE WHEN s.logout IS NULL THEN a.time < coalesce(s.next_login, TIMESTAMP '9999-01-01') ELSE a.time <= s.logout END
QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY s.login DESC NULLS LAST, s.session_history_id DESC) = 1
"""

USER_VISITS_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) user_id, type_id, time, action_id FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
g AS (SELECT *, CASE WHEN time - lag(time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS gap FROM a WINDOW w AS (PARTITION BY user_id ORDER BY time, action_id)),
v AS (SELECT *, sum(gap) OVER (PARTITION BY user_id ORDER BY time, action_id) AS visit FROM g)
SELECT user_id, min(time) AS started, max(time) AS ended, count(*) AS actions, count(*) FILTER (type_id = 1) AS saves FROM v GROUP BY user_id, visit
"""
