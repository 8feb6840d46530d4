import os
import re

import pytest

from lakescope.operators import ordered
from lakescope.plans import catalog
from lakescope.session import build_session, materialize
from tests.helpers import get_executed_plan, run_checks_concurrently
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Tune the JVM for thousands of tiny jobs, where compilation and class loading dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        # Keep the checkout off the workers' sys.path to simulate executors without the package installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the dataset directory, parametrized over the `--tables` option."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def _results(request, spark, data_dir):
    def run_query(name):
        result = catalog()[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
        )
        return materialize(result)

    return run_checks_concurrently(
        {
            mark.args[0]
            for test in request.session.items
            for mark in test.iter_markers("query")
        },
        run_query,
    )


@pytest.fixture
def result(request, _results):
    """Return the result of running the query named in the test's `query` marker on `data_dir`."""
    return _results[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the slice size limits so that ordered operators split even the small test groups."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 7)


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "query(name): the ready-made query whose `result` the test looks at"
    )


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="folders under TEST_DATA_DIR, or 'awkward'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )
