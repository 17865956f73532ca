"""Compare each job with its reference SQL on typical, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import all_jobs
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

JOBS = all_jobs()

# Approximations, models and file sizes have no exact expected result and are tested separately.
JOBS_WITHOUT_SQL = {
    *(name for name in JOBS if name.startswith("approx_") or name.endswith("_model")),
    "player_style_clusters",
    "auto_sorted_write",
    "file_layout_report",
    "sort_order_size_comparison",
    "warehouse_publish",
}


@pytest.fixture(
    scope="module", params=["small_source", "awkward_source", "empty_source"]
)
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, source):
    """Submit the selected jobs concurrently up front, as one small job underutilizes Spark."""

    def run_job(name):
        result = JOBS[name](spark, source)
        return result.columns, result.collect(), get_physical_plan(result)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, source, outcomes):
    columns, rows, plan = outcomes[name].result()

    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan or name == "custom_measure_by_player"
    if name not in JOBS_WITHOUT_SQL:
        expected_columns, expected_rows = run_sql(source, get_reference_sql(JOBS[name]))
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
