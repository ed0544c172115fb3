"""Typed scans and staging."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import SOURCE_TABLES, duck
from pagetally.schema import SOURCE_SCHEMAS
from pagetally.sources.staging import stage_sources
from pagetally.sources.tables import MissingColumnError, table_path, table_scan


def test_scan_has_declared_schema(spark, sf001):
    for name in SOURCE_TABLES:
        df = table_scan(spark, table_path(sf001, name), SOURCE_SCHEMAS[name], name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in SOURCE_SCHEMAS[name].fields
        ]


def test_staging_counts_and_nulls_empty_strings(spark, data_root):
    source = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staged"
    summary = {r.table_name: r for r in stage_sources(spark, source, out).collect()}
    con = duck(source)
    for name in SOURCE_TABLES:
        strings = [f.name for f in SOURCE_SCHEMAS[name].fields if f.dataType.simpleString() == "string"]
        empties = sum(con.execute(f"SELECT count(*) FROM {name} WHERE \"{c}\" = ''").fetchone()[0] for c in strings)
        assert summary[name].rows == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert summary[name].empty_strings == empties
        staged = spark.read.parquet(table_path(out, name))
        assert staged.count() == summary[name].rows
        for c in strings:
            assert staged.where(F.col(c) == "").count() == 0


def test_staging_fails_before_writing_on_missing_column(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = f"{work}/source", f"{work}/staged"
    for name in SOURCE_TABLES:
        df = spark.read.parquet(table_path(sf001, name))
        if name == "users":
            df = df.drop("user_name")
        df.write.parquet(table_path(source, name))
    with pytest.raises(MissingColumnError):
        stage_sources(spark, source, out)
    assert not os.path.exists(out)


def test_staging_fails_before_writing_on_unreadable_value(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = f"{work}/source", f"{work}/staged"
    number = next(f.name for f in SOURCE_SCHEMAS["htr"].fields if f.dataType.simpleString() == "bigint" and f.name.startswith("nr_"))
    for name in SOURCE_TABLES:
        df = spark.read.parquet(table_path(sf001, name))
        if name == "htr":  # made up for the test: a number that can't be read
            df = df.withColumn(number, F.lit("twelve"))
        df.write.parquet(table_path(source, name))
    with pytest.raises(PySparkException):
        stage_sources(spark, source, out)
    assert not os.path.exists(out)
