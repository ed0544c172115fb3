"""User activity metrics from the action log: logins, saves, top savers.

The log is append-only and dirty: about 0.5% of rows are exact repeats and a
few arrive days late. Counts take the table as stored (repeats count), while
distinct-user counts are unaffected by repeats by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, SAVERS_TOP, Categories
from pagetally.functions.period import Period, at_midnight, day_of
from pagetally.operators.aggregates import count_unique
from pagetally.operators.filters import period_filter
from pagetally.operators.ranking import by_count, top_k
from pagetally.plans.calendar import day_calendar
from pagetally.sources.tables import Tables


def period_filter_actions(t: Tables, p: Period) -> DataFrame:
    return period_filter(t.actions, "time", p)


def activity_counts(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``unique_logins, save_actions`` in one pass over the period's actions."""
    a = period_filter(t.actions, "time", p)
    return a.agg(
        F.count_distinct(F.when(F.col("type_id") == c.login_action, F.col("user_id"))).alias("unique_logins"),
        F.count_if(F.col("type_id") == c.save_action).alias("save_actions"),
    )


def unique_logins(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    a = period_filter(t.actions, "time", p).where(F.col("type_id") == c.login_action)
    return count_unique(a, "user_id", name="unique_logins")


def save_actions(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    a = period_filter(t.actions, "time", p)
    return a.agg(F.count_if(F.col("type_id") == c.save_action).alias("save_actions"))


def top_savers(t: Tables, p: Period, k: int = SAVERS_TOP, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``rank, user_name, saves``: user names with the most saves, repeats counted."""
    saves = (
        period_filter(t.actions, "time", p)
        .where(F.col("type_id") == c.save_action)
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("saves"))
    )
    return top_k(saves, by_count("saves", "user_name"), k).select("rank", "user_name", "saves")


def counts_and_savers(t: Tables, p: Period, k: int = SAVERS_TOP, c: Categories = DEFAULT_CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """``activity_counts`` and ``top_savers`` from one aggregate over the period's actions.

    Spark shuffles that aggregate once for both, as long as both use its count: they would
    otherwise be planned with columns or filters of their own.
    """
    login, save = (F.col("type_id") == kind for kind in (c.login_action, c.save_action))
    rows = period_filter(t.actions, "time", p).where(login | save)
    by_user = rows.groupBy(save.alias("save"), F.when(login, F.col("user_id")).alias("login_id"), F.when(save, F.col("user_name")).alias("user_name"))
    by_user = by_user.agg(F.count(F.lit(1)).alias("n"))
    saves = F.when(F.col("save"), F.col("n")).otherwise(0)
    counts = by_user.agg(F.count_if(F.col("login_id").isNotNull() & (F.col("n") > 0)).alias("unique_logins"), F.sum(saves).alias("save_actions"))
    savers = by_user.select("user_name", saves.alias("saves")).where("saves > 0")
    return counts, top_k(savers, by_count("saves", "user_name"), k).select("rank", "user_name", "saves")


def approx_unique_logins(t: Tables, p: Period, lg_k: int = 14, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """Estimated distinct login users, from a mergeable sketch of fixed size."""
    a = period_filter(t.actions, "time", p).where(F.col("type_id") == c.login_action)
    return a.agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_k))).cast("double").alias("unique_logins_estimate"))


def daily_activity(actions: DataFrame, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``day, user_id, user_name, logins, saves`` per calendar day and user.

    Rows with null time or type are skipped, null users are groups of their own,
    and days with neither a login nor a save give no row.
    """
    rows = actions.where(
        F.col("time").isNotNull() & F.col("type_id").isin(c.login_action, c.save_action)
    )
    return rows.groupBy(day_of(F.col("time")).alias("day"), "user_id", "user_name").agg(
        F.count_if(F.col("type_id") == c.login_action).alias("logins"),
        F.count_if(F.col("type_id") == c.save_action).alias("saves"),
    )


def daily_activity_by_user(t: Tables, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    return daily_activity(t.actions, c)


def daily_unique_logins(t: Tables, first: dt.date, last: dt.date, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``as_of, unique_logins`` for the daily period of every date in ``[first, last]``.

    A login at day ``b`` belongs to the daily report of ``b + 1``, and also to
    that of ``b`` when it is exactly at midnight. Logins are first reduced to
    distinct ``(day, midnight, user)``, which bounds the rows that fan out to
    report dates by users x days, not by log size.
    """
    lo = dt.datetime.combine(first - dt.timedelta(days=1), dt.time())
    hi = dt.datetime.combine(last, dt.time())
    logins = (
        t.actions.where(
            (F.col("type_id") == c.login_action)
            & F.col("user_id").isNotNull()
            & F.col("time").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
        )
        .select(day_of(F.col("time")).alias("day"), at_midnight(F.col("time")).alias("m"), "user_id")
        .distinct()
    )
    by_date = (
        logins.select(
            F.explode(
                F.when(F.col("m"), F.array(F.col("day"), F.date_add("day", 1))).otherwise(
                    F.array(F.date_add("day", 1))
                )
            ).alias("as_of"),
            "user_id",
        )
        .groupBy("as_of")
        .agg(F.count_distinct("user_id").alias("unique_logins"))
    )
    return (
        day_calendar(t.spark, first, last)
        .join(by_date, "as_of", "left")
        .select("as_of", F.coalesce("unique_logins", F.lit(0).cast("long")).alias("unique_logins"))
    )


_PERIOD = "time BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-17 00:00:00'"

PERIOD_FILTER_ACTIONS_SQL = f"""
SELECT action_id, user_id, user_name, type_id, time, docid, client FROM actions WHERE {_PERIOD}
"""
UNIQUE_LOGINS_SQL = f"""
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS unique_logins
FROM actions WHERE {_PERIOD} AND type_id = 2
"""
SAVE_ACTIONS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS save_actions FROM actions WHERE {_PERIOD} AND type_id = 1
"""
TOP_SAVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY saves DESC, user_name ASC NULLS LAST) AS INTEGER) AS rank,
       user_name, saves
FROM (SELECT user_name, CAST(count(*) AS BIGINT) AS saves FROM actions
      WHERE {_PERIOD} AND type_id = 1 GROUP BY user_name)
QUALIFY rank <= 6
"""
DAILY_ACTIVITY_BY_USER_SQL = """
SELECT CAST(time AS DATE) AS day, user_id, user_name,
       CAST(coalesce(count_if(type_id = 2), 0) AS BIGINT) AS logins,
       CAST(coalesce(count_if(type_id = 1), 0) AS BIGINT) AS saves
FROM actions WHERE time IS NOT NULL AND type_id IN (1, 2)
GROUP BY ALL
"""
DAILY_UNIQUE_LOGINS_SQL = """
SELECT CAST(d.as_of AS DATE) AS as_of, CAST(count(DISTINCT a.user_id) AS BIGINT) AS unique_logins
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS as_of) d
LEFT JOIN actions a
  ON a.type_id = 2 AND a.time BETWEEN CAST(d.as_of AS TIMESTAMP) - INTERVAL 1 DAY AND CAST(d.as_of AS TIMESTAMP)
GROUP BY d.as_of
"""
