import pytest

from lakescope.plans import catalog
from tests.helpers import run_checks_concurrently
from tests.made_up import write_tables

# These queries report on a fixed list of columns or jobs, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"watermark_candidates": 3, "logged_job_run": 3}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), empty=True)
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    return run_checks_concurrently(
        query_names, lambda name: catalog()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", catalog())
def test_query_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
