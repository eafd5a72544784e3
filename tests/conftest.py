"""A shared local Spark session, used concurrently by tests marked ``side_by_side``."""

import inspect
import threading
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from linkscout.session import local_session

pytest.register_assert_rewrite("tests.support")

INJECTED_FAILURES = 3
OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    session = local_session(settings=conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["whole", "tiled"])
def session(request, spark):
    """Provide the default session, then one with a tiny skew threshold and auto-broadcast off."""
    return get_session_variant(spark, request.param)


def get_session_variant(spark, variant: str):
    if variant == "whole":
        return spark
    tiled_session = spark.newSession()
    tiled_session.conf.set(TILE_ROWS_CONF_KEY, "16")
    tiled_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return tiled_session


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping shuffle outputs and cached blocks.

    The number of injected failures stays below Spark's stage retry limit.
    """
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(INJECTED_FAILURES):
            if stop_event.wait(1.5):
                return
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                env.blockManager().removeRdd(rdd_id)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(autouse=True)
def run_side_by_side(request, tmp_path_factory):
    """Run a module's ``side_by_side`` tests concurrently when pytest reaches the first one.

    These tests spend most of their time waiting for Spark. They may take parametrized arguments,
    ``session``, ``tmp_path``, ``record_property``, and fixtures with module scope or wider.
    """
    if (
        not request.node.get_closest_marker("side_by_side")
        or OUTCOME in request.node.stash
    ):
        return

    def resolve_argument(item: pytest.Function, name: str):
        if name == "session":
            return get_session_variant(
                request.getfixturevalue("spark"), item.callspec.params[name]
            )
        if name == "record_property":
            return lambda *entry: item.user_properties.append(entry)
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("own")
        return request.getfixturevalue(name)

    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.module is request.module and item.get_closest_marker(
                "side_by_side"
            ):
                param_names = inspect.signature(item.obj).parameters
                item.stash[OUTCOME] = pool.submit(
                    item.obj, *[resolve_argument(item, name) for name in param_names]
                )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the stashed outcome of a test that already ran in the thread pool."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True
