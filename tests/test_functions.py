from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetally.functions.durations import format_duration
from pagetally.functions.pages import page_set
from pagetally.functions.period import Period, period_bounds, period_label


def test_period_bounds_and_labels():
    assert period_bounds(dt.date(2024, 3, 17), 7) == (dt.date(2024, 3, 10), dt.date(2024, 3, 17))
    assert [period_label(d) for d in (1, 7, 30, 31)] == ["Daily", "Weekly", "Monthly", ""]
    with pytest.raises(ValueError):
        Period(dt.date(2024, 3, 17), 0)


def test_format_duration(spark):
    cases = [999, 3661000, 90000000, 360000000, 2147483648, -61000, None]
    df = spark.createDataFrame([(c,) for c in cases], "ms bigint").select(format_duration("ms").alias("t"))
    assert [r.t for r in df.collect()] == [
        "00:00:00", "01:01:01", "25:00:00", "100:00:00", "596:31:23", "00:-1:-1", None,
    ]


def _pages(spark, lists):
    df = spark.createDataFrame([(s,) for s in lists], "pages string")
    return [r.p for r in df.select(page_set("pages").alias("p")).collect()]


def test_page_range_examples(spark):
    got = _pages(spark, ["1-3,2-4,9", "7", " 2 - 3 ", "5-3", "1,x", "", "3-", "2--5", "0,100000,100001", "007"])
    assert got == [[1, 2, 3, 4, 9], [7], [2, 3], [], [1], [], [], [], [100000], [7]]


def _expected_pages(text: str) -> list[int]:
    """Straightforward parser used as the brute-force check."""
    out: set[int] = set()
    for tok in text.split(","):
        m = re.fullmatch(r"\s*(\d+)\s*(?:-\s*(\d+)\s*)?", tok)
        if not m:
            continue
        lo = int(m.group(1))
        hi = int(m.group(2)) if m.group(2) is not None else lo
        if 1 <= lo <= hi <= 100000:
            out.update(range(lo, hi + 1))
    return sorted(out)


_token = st.one_of(
    st.integers(0, 60).map(str),
    st.tuples(st.integers(0, 60), st.integers(0, 60)).map(lambda t: f"{t[0]}-{t[1]}"),
    st.tuples(st.integers(0, 60), st.integers(0, 60)).map(lambda t: f" {t[0]} - {t[1]} "),
    st.sampled_from(["x", "", "-", "3-", "-4", "1--2", " ", "99999-100001"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_token, min_size=1, max_size=6).map(",".join), min_size=1, max_size=8))
def test_page_ranges_match_brute_force(spark, lists):
    assert _pages(spark, lists) == [_expected_pages(s) for s in lists]


def test_long_page_lists_merge_in_linear_time(spark):
    tokens = 100_000
    text = ",".join(f"{1 + (7 * i) % 50_000}-{2 + (7 * i) % 50_000}" for i in range(tokens))
    df = spark.createDataFrame([(text,)], "pages string")
    assert df.select(page_set("pages").alias("p")).first().p == list(range(1, 50_002))
