"""Test that results are unchanged after losing shuffle output and cached blocks (executor loss)."""

import pytest

from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from tests.support import sample_dir
from tests.test_plans import check


@pytest.mark.parametrize("name", ["export_all_relations", "friend_communities"])
def test_plans_recover_from_executor_loss(spark, losing_executors, name):
    session = spark.newSession()
    session.conf.set(TILE_ROWS_CONF_KEY, "200")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    check(session, name, sample_dir("sf0.001"))
