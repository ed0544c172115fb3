"""Usage statements of accounts across actions, uploads and jobs.

Actions and documents name their account by id. Jobs name it by login, whose case and
surrounding spaces vary. Usage of unknown, missing or ambiguous accounts is kept apart,
so that the statements add up to the totals of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import DEFAULT_CATEGORIES, Categories
from pagetally.functions.durations import job_duration, null_as_zero
from pagetally.functions.period import Period
from pagetally.operators.filters import category_filter, period_filter
from pagetally.sources.tables import Tables

UNMATCHED_TABLE = "unmatched_usage"
MEASURES = ("logins", "saves", "images", "jobs", "runtime_ms")


def login_key(name: Column | str) -> Column:
    """A login without surrounding spaces, in lower case."""
    return F.lower(F.trim(name))


def _used(t: Tables, p: Period, c: Categories) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Actions, placed images and jobs of a period, each with its ``owner`` as accounts are matched."""
    actions = category_filter(period_filter(t.actions, "time", p), "type_id", (c.login_action, c.save_action))
    images = (
        period_filter(t.images, "created", p).select("image_id")
        .join(t.doc_pages.select("image_id", "docid"), "image_id")
        .join(t.doc_md.select("docid", "uploader_id"), "docid")
    )
    return (
        actions.withColumn("owner", F.col("user_id")),
        images.withColumn("owner", F.col("uploader_id")),
        period_filter(t.jobs, "started", p).withColumn("owner", login_key("userid")),
    )


def _accounts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Accounts by id, and by login where it is unique: ``(key, account)``."""
    ids = t.users.select(F.col("user_id").alias("key"), F.col("user_id").alias("account"))
    names = t.users.groupBy(login_key("user_name").alias("key")).agg(F.min("user_id").alias("account"), F.count("*").alias("n"))
    return ids, names.where("n = 1").drop("n")


def account_usage(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``user_id`` and ``MEASURES`` of every account with usage in the period.

    Usage that fits no account is in one row with a null ``user_id``. ``images`` counts
    distinct images that were uploaded in the period and placed in known documents.
    """
    actions, images, jobs = _used(t, p, c)
    ids, names = _accounts(t)
    owned = F.col("owner") == F.col("key")
    finished = F.when(F.col("state") == c.finished_state, job_duration())
    # Usage is added up by owner before accounts are looked up, so a busy one isn't shuffled row by row.
    actions = actions.groupBy("owner").agg(
        F.count_if(F.col("type_id") == c.login_action).alias("logins"), F.count_if(F.col("type_id") == c.save_action).alias("saves")
    ).join(ids, owned, "left").select("account", "logins", "saves")
    jobs = jobs.groupBy("owner").agg(F.count("*").alias("jobs"), F.sum(finished).alias("runtime_ms"))
    jobs = jobs.join(names, owned, "left").select("account", "jobs", "runtime_ms")
    images = images.select("owner", "image_id").distinct().join(ids, owned, "left").groupBy("account").agg(F.count_distinct("image_id").alias("images"))
    usage = actions.unionByName(images, allowMissingColumns=True).unionByName(jobs, allowMissingColumns=True)
    return usage.groupBy(F.col("account").alias("user_id")).agg(*[null_as_zero(F.sum(m)).alias(m) for m in MEASURES])


def unmatched_usage(t: Tables, p: Period, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """``kind, id, owner``: the actions, documents and jobs of the period that fit no account.

    ``owner`` is the account's id or login as stored. Documents are those that got images in the period.
    """
    actions, images, jobs = _used(t, p, c)
    ids, names = _accounts(t)

    def rows(kind: str, used: DataFrame, key: str, owner: str, accounts: DataFrame) -> DataFrame:
        left = used.join(accounts, F.col("owner") == F.col("key"), "left_anti")
        return left.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(owner).cast("string").alias("owner"))

    return (
        rows("action", actions, "action_id", "user_id", ids)
        .union(rows("document", images, "docid", "uploader_id", ids).distinct())
        .union(rows("job", jobs, "job_id", "userid", names))
    )


def account_usage_run(t: Tables, p: Period, tables_dir: str, c: Categories = DEFAULT_CATEGORIES) -> DataFrame:
    """Store the period's unmatched usage in a table of its own and return the statements."""
    unmatched_usage(t, p, c).write.mode("overwrite").parquet(f"{tables_dir}/{UNMATCHED_TABLE}/days={p.days}/as_of={p.as_of}")
    return account_usage(t, p, c)


ACCOUNT_USAGE_SQL = """
WITH names AS (
  SELECT lower(trim(user_name, ' ')) AS name, min(user_id) AS user_id FROM users GROUP BY 1 HAVING count(*) = 1
), usage AS (
  SELECT u.user_id, CAST(type_id = 2 AS INT) AS logins, CAST(type_id = 1 AS INT) AS saves, 0 AS images, 0 AS jobs, 0 AS runtime_ms
  FROM actions a LEFT JOIN users u ON a.user_id = u.user_id
  WHERE type_id IN (1, 2) AND time BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-03-01'
  UNION ALL
  SELECT u.user_id, 0, 0, count(DISTINCT image_id), 0, 0
  FROM images i JOIN doc_pages USING (image_id) JOIN doc_md d USING (docid) LEFT JOIN users u ON d.uploader_id = u.user_id
  WHERE i.created BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-03-01' GROUP BY u.user_id
  UNION ALL
  SELECT n.user_id, 0, 0, 0, 1, CASE WHEN state = 'FINISHED' THEN endtime - starttime END
  FROM jobs LEFT JOIN names n ON lower(trim(userid, ' ')) = n.name
  WHERE started BETWEEN TIMESTAMP '2024-01-31' AND TIMESTAMP '2024-03-01'
)
SELECT user_id, CAST(sum(logins) AS BIGINT) AS logins, CAST(sum(saves) AS BIGINT) AS saves, CAST(sum(images) AS BIGINT) AS images,
  CAST(sum(jobs) AS BIGINT) AS jobs, CAST(coalesce(sum(runtime_ms), 0) AS BIGINT) AS runtime_ms
FROM usage GROUP BY user_id
"""
