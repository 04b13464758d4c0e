"""Fixtures for the corpus operator tests."""

import pytest

from farelake.operators import joins
from tests.support.rows import session_settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that small inputs exercise the shuffle and salted joins used for large ones."""
    for name, value in {
        "MAX_BROADCAST_BYTES": -1,
        "ROWS_PER_TASK": 1,
        "SAMPLE_FRACTION": 1.0,
    }.items():
        monkeypatch.setattr(joins, name, value)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
