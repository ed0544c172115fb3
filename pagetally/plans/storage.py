"""Storage held by accounts, and images that no document uses any more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.sources.tables import Tables

UNUSED_TABLE = "unused_images"


def _held(t: Tables) -> DataFrame:
    """``(image_id, user_id)``: each image once for every account with a document that has it."""
    owners = t.doc_md.where("uploader_id is not null").select("docid", F.col("uploader_id").alias("user_id"))
    return t.doc_pages.select("docid", "image_id").join(owners, "docid").select("image_id", "user_id").distinct()


def storage_usage_run(t: Tables, tables_dir: str) -> DataFrame:
    """Images and bytes of every account, and how many of them it alone holds.

    Stores the images that no account holds in a table of their own; they make up the row with
    a null ``user_id``.
    """
    held = _held(t)
    unused = t.images.join(held, "image_id", "left_anti")
    path = f"{tables_dir}/{UNUSED_TABLE}"
    unused.write.mode("overwrite").parquet(path)

    size = F.coalesce("size_bytes", F.lit(0).cast("long")).alias("size")
    holders = held.groupBy("image_id").agg((F.min("user_id") == F.max("user_id")).alias("alone"))
    used = held.join(holders, "image_id").join(t.images.select("image_id", size), "image_id").select("user_id", "size", "alone")
    rest = t.spark.read.schema(unused.schema).parquet(path).select(F.lit(None).cast("long"), size, F.lit(True))
    own = F.when(F.col("alone"), F.col("size")).otherwise(0)
    return used.union(rest).groupBy("user_id").agg(
        F.count("*").alias("images"), F.sum("size").alias("bytes"), F.count_if("alone").alias("own_images"), F.sum(own).alias("own_bytes")
    )


STORAGE_USAGE_SQL = """
WITH held AS (
  SELECT DISTINCT d.uploader_id AS user_id, image_id, coalesce(size_bytes, 0) AS size
  FROM images JOIN doc_pages USING (image_id) JOIN doc_md d USING (docid) WHERE uploader_id IS NOT NULL
), rows AS (
  SELECT user_id, size, count(*) OVER (PARTITION BY image_id) = 1 AS alone FROM held
  UNION ALL SELECT NULL, coalesce(size_bytes, 0), true FROM images WHERE image_id NOT IN (SELECT image_id FROM held)
)
SELECT user_id, count(*) AS images, CAST(sum(size) AS BIGINT) AS bytes, count(*) FILTER (alone) AS own_images, CAST(coalesce(sum(size) FILTER (alone), 0) AS BIGINT) AS own_bytes
FROM rows GROUP BY user_id
"""
