from __future__ import annotations

import pytest

from cartmill.llm import lookups
from tests.support.checks import LARGE_TABLE_SETTINGS, settings


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate tables that are too large to broadcast."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", -1)
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield
