"""Job runtime expressions.

Jobs store wall-clock start and end as epoch milliseconds. A duration is their
difference, kept as a plain ``bigint`` of milliseconds (training jobs can run
for weeks, beyond 32-bit range). All are JVM-side ``Column`` expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
MS_PER_SECOND = 1_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def job_duration(starttime: Column | str = "starttime", endtime: Column | str = "endtime") -> Column:
    """Elapsed milliseconds; null if either side is null, negative if the job ends first."""
    return _col(endtime) - _col(starttime)


def trunc_div(value: Column, unit: int) -> Column:
    """Integral division truncating toward zero (``value % unit`` keeps the dividend's sign)."""
    return ((value - value % unit) / unit).cast("long")


def format_duration(ms: Column | str) -> Column:
    """``HH:MM:SS`` text of a millisecond count.

    Each field is truncated toward zero, padded to two digits and signed when
    negative; hours never wrap, so 90000000 is ``25:00:00``. Null stays null.
    """
    m = _col(ms).cast("long")
    hours = trunc_div(m, MS_PER_HOUR)
    minutes = trunc_div(m, MS_PER_MINUTE) % 60
    seconds = trunc_div(m, MS_PER_SECOND) % 60
    return F.when(m.isNotNull(), F.format_string("%02d:%02d:%02d", hours, minutes, seconds))


def null_as_zero(c: Column | str) -> Column:
    """Read a missing sum as 0, as the report prints it."""
    return F.coalesce(_col(c), F.lit(0).cast("long"))
