"""Fixtures for the text operator tests."""

import pytest

from skyledger.operators.joins import BROADCAST_LIMIT_CONF_KEY


@pytest.fixture(scope="session")
def shuffling(spark):
    """A session with broadcast joins disabled, so that lookups shuffle as they would at scale."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONF_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
