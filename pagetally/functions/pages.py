"""Page range lists.

Jobs name the pages they worked on as a comma-separated list such as
``1-12``, ``7``, ``3-9,11,14-18`` or `` 2 - 5 ``. A token is ``n`` or ``a-b``
(inclusive, 1-based, spaces allowed around numbers and dash). Junk, reversed
and out-of-range tokens are dropped; the other tokens of the string still count.

Parsing is a chain of built-in higher-order array functions, so it runs inside
whole-stage code generation with no Python. Valid ranges are sorted and merged
before they are expanded, so overlapping tokens never materialise a page twice
and one row expands to at most ``MAX_PAGE_NUMBER`` pages however many tokens
its string has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.config import MAX_PAGE_NUMBER

# One token: digits, optionally dash and digits, spaces around either.
PAGE_TOKEN = r"^\s*(\d+)\s*(?:-\s*(\d+)\s*)?$"


def _parse_token(token: Column) -> Column:
    matched = token.rlike(PAGE_TOKEN)
    lo = F.regexp_extract(token, PAGE_TOKEN, 1).try_cast("long")
    second = F.regexp_extract(token, PAGE_TOKEN, 2)
    hi = F.when(second == "", lo).otherwise(second.try_cast("long"))
    ok = matched & lo.isNotNull() & hi.isNotNull() & (lo >= 1) & (hi <= MAX_PAGE_NUMBER) & (lo <= hi)
    return F.when(ok, F.struct(lo.alias("lo"), hi.alias("hi")))


def _merge(sorted_ends: Column) -> Column:
    """Union of ranges, given all their low and all their high ends, each sorted.

    After the i lowest high ends comes a gap exactly where the next low end lies
    beyond them, so merged ranges are found by comparing neighbours.
    """
    lo, hi = sorted_ends["lo"], sorted_ends["hi"]
    starts = F.filter(lo, lambda x, i: F.coalesce(x > F.get(hi, i - 1) + 1, F.lit(True)))
    stops = F.filter(hi, lambda x, i: F.coalesce(F.get(lo, i + 1) > x + 1, F.lit(True)))
    return F.zip_with(starts, stops, lambda a, b: F.struct(a.alias("lo"), b.alias("hi")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def page_ranges(pages: Column | str) -> Column:
    """Sorted, disjoint ``array<struct<lo,hi>>`` of the valid ranges of a list."""
    p = F.col(pages) if isinstance(pages, str) else pages
    parsed = F.filter(F.transform(F.split(p, ","), _parse_token), lambda r: r.isNotNull())
    ends = _once(parsed, lambda r: F.struct(F.array_sort(r["lo"]).alias("lo"), F.array_sort(r["hi"]).alias("hi")))
    return _once(ends, _merge)


def page_set(pages: Column | str) -> Column:
    """Sorted distinct page numbers (``array<int>``) named by a range list."""
    return F.flatten(
        F.transform(page_ranges(pages), lambda r: F.sequence(r["lo"], r["hi"]).cast("array<int>"))
    )


def expand_page_ranges(df: DataFrame, pages_col: str = "pages", keep: tuple[str, ...] = ("job_id", "docid")) -> DataFrame:
    """One row per input row and distinct page: ``keep`` columns and ``page``.

    Rows whose list is null or has no valid token produce no rows.
    """
    return df.where(F.col(pages_col).isNotNull()).select(
        *keep, F.explode(page_set(pages_col)).alias("page")
    )
