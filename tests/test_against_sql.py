"""Every job that can be expressed in SQL must return the same rows as DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.support import recorded_plans


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return the selected jobs' futures and executed plans. Jobs mostly wait, so run in threads."""
    items = request.session.items
    test_params = (
        item.callspec.params for item in items if "results" in item.fixturenames
    )
    jobs = dict.fromkeys(params["job"] for params in test_params if "job" in params)
    with recorded_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {
            job: pool.submit(lambda f: f(spark, data_dir).toArrow(), job)
            for job in jobs
        }
    return futures, plans


def test_no_job_uses_a_cross_join(results):
    _, plans = results
    assert re.findall(r"(?:CartesianProduct|NestedLoopJoin).*", "".join(plans)) == []
