from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from pagetally.schema import HISTORY_SCHEMAS, SOURCE_SCHEMAS
from pagetally.sources.tables import Tables

SCHEMAS = SOURCE_SCHEMAS | HISTORY_SCHEMAS
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("pagetally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tables(spark, **rows) -> Tables:
    """Tables from small row lists; unnamed tables are empty."""
    frames = {}
    for name, data in rows.items():
        frames[name] = spark.createDataFrame(data, SCHEMAS[name])
    for name in SCHEMAS:
        frames.setdefault(name, spark.createDataFrame([], SCHEMAS[name]))
    return Tables.from_frames(spark, **frames)


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
