"""The command line rejects bad periods before starting Spark and runs a report."""

from __future__ import annotations

import tempfile

import pytest

from pagetally.__main__ import main


def test_bad_days_rejected_before_spark():
    with pytest.raises(ValueError):
        main(["report", "--source", "/nonexistent", "--days", "0", "--tables", "/nonexistent"])
