"""pagetally: usage analytics of a document-transcription platform on Apache Spark.

From tables of user actions, background jobs, uploaded images, sessions and
trained models it computes the platform's daily, weekly and monthly usage
reports: active and new users, job counts by kind, upload volumes, per-user
leaderboards, job runtimes and all-time totals.

Layout:

* :mod:`pagetally.sources` typed scans (Parquet, JDBC), staging, report tables
* :mod:`pagetally.functions` column expressions: periods, durations, page ranges, text
* :mod:`pagetally.operators` filters, lineage joins, aggregates, leaderboards
* :mod:`pagetally.plans` the report's metrics, the report row, runs and backfills
* :mod:`pagetally.streaming` daily activity and uploads kept up to date from streams
* :mod:`pagetally.entrypoints` one ``(spark, source_dir)`` job per query
"""

__version__ = "0.1.0"
