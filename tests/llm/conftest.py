"""Fixtures for exercising large-scale code paths with small inputs."""

import pytest

from linkscout.llm import corpus
from linkscout.llm.groups import TILE_SIDE_SETTING


@pytest.fixture(scope="session")
def strained(spark):
    """Provide a session with a tiny tile size and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(TILE_SIDE_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plan of every DataFrame staged during a test."""
    plans = []
    original_materialize = corpus.materialize

    def record_and_materialize(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **options)

    monkeypatch.setattr(corpus, "materialize", record_and_materialize)
    return plans
