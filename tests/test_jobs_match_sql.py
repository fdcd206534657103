"""Tests that every job with an equivalent SQL statement matches it on four datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridedesk.jobs import JOBS
from ridedesk.plain_sql import list_statement_names
from ridedesk.runtime.session import overridden
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_rows,
    run_named_statement,
)

JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())
SETTINGS_BY_DATASET = {
    "sample": {},
    "awkward": LARGE_DATA_SETTINGS,
    "tiny": {},
    "empty": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def outcomes(request, spark):
    """Collect the selected jobs' rows concurrently, as query planning dominates at this size."""
    folder = request.getfixturevalue(request.param)
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = {item.callspec.params["name"] for item in module_tests}
    with overridden(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return folder, {
            name: pool.submit(lambda job: collect_rows(job(spark, folder)), JOBS[name])
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(outcomes, name):
    folder, futures = outcomes
    assert_same_rows(futures[name].result(), run_named_statement(folder, name))
