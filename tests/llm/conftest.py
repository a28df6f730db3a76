"""Fixtures for the corpus tests."""

import pytest

from flatstar.llm.common.frames import BROADCAST_SETTING


@pytest.fixture
def without_broadcasts(spark, configure):
    """Disable broadcast joins so that every lookup uses its large-table fallback."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)
