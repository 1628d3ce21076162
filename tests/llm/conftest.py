"""Fixtures for the corpus operators."""

import pytest

from starload.operators import skew


@pytest.fixture
def sample(snapshots) -> str:
    return snapshots["sample"]


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every table as too large to broadcast and lower the hot-key salting threshold to a few rows."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "_ROWS_PER_SALT", 3)
