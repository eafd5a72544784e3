"""Test each plan against its reference SQL on sample, edge-case and empty datasets.

Plans without reference SQL must return no duplicates, and at least one row for non-empty input.
Their values are checked against brute-force implementations in other modules.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from linkscout.plans.catalog import all_plans
from linkscout.sources.tables import table_path
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import assert_matches_sql, sample_dir

PLANS = all_plans()
DATASETS = ["sample", "odd", "empty"]


def get_reference_sql(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def check(session, name: str, data_dir: str) -> None:
    result_df = PLANS[name](session, data_dir)
    reference_sql = get_reference_sql(name)
    if reference_sql is None:
        result_table = result_df.toArrow()
        has_input = pq.read_metadata(table_path(data_dir, "edge_lines")).num_rows > 0
        assert result_df.distinct().count() == result_table.num_rows >= has_input
    else:
        assert_matches_sql(result_df, reference_sql, data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected checks concurrently, since each mostly waits on small Spark jobs."""
    stress_session = spark.newSession()
    stress_session.conf.set(TILE_ROWS_CONF_KEY, "200")
    stress_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stress_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    setups = {
        "sample": (spark, sample_dir("sf0.001")),
        "odd": (
            stress_session,
            write_tables(make_edge_case_rows(), str(tmp_path_factory.mktemp("odd"))),
        ),
        "empty": (spark, write_tables({}, str(tmp_path_factory.mktemp("empty")))),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(
            check, setups[dataset][0], name, setups[dataset][1]
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("folder", DATASETS)
def test_plan_runs_and_matches_reference_sql(checks, name, folder):
    checks[name, folder].result()
