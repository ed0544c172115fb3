"""Words and letters as the operators on native columns see them."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def words(column: str | Column, gap: str = SPACE) -> Column:
    """The words of a text in order: what lies between matches of ``gap``. A null text has none."""
    text = F.col(column) if isinstance(column, str) else column
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), gap), "")


def lower_ascii(column: str | Column) -> Column:
    """A text with A-Z in lower case and all else as it is."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
